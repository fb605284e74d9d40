"""Named Parquet tables of a panel data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Rows of the metric table that one task compares for repeats.
TASK_ROWS = 250_000

METRIC_COLUMNS = [
    "metric", "year", "quarter", "month", "frequency", "org", "org_name", "numerator", "denominator", "value",
]

# Canonical schema of the tidy metric table.
METRIC_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("org", T.StringType()),
    T.StructField("org_name", T.StringType()),
    T.StructField("numerator", T.DoubleType()),
    T.StructField("denominator", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tidy metric table, exact repeated rows kept once.

    Rows are dealt out by metric and org before they are compared, to as many tasks as keep each at about ``TASK_ROWS``
    rows in memory; jobs that group by both keys then need no further shuffle.
    """
    rows = read_table(spark, tables_dir, "metric_values").select(*METRIC_COLUMNS)
    # Parquet keeps the number of rows, so that no data is read for the count
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    return rows.repartition(tasks, "metric", "org").dropDuplicates()


def empty_metric_table(spark: SparkSession) -> DataFrame:
    """Typed empty metric table, for sources that are not usable."""
    return spark.createDataFrame([], METRIC_SCHEMA)
