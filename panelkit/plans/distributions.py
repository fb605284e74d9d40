"""Distribution of metric values per organisation, from stored summaries of each period that merge.

A summary is a quantile sketch with the number, the smallest and the largest of its values. Sketches of different periods
merge without losing accuracy, so a new period is read once and older ones are never read again.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.common import status_norm
from panelkit.session import shared_dir
from panelkit.sources import filesystem as fsys
from panelkit.sources.tables import read_table

PERIOD = ["year", "quarter", "month"]
GROUP = ["metric", "frequency", "org"]
# Sketches of this size misplace a quantile by less than 0.3 % of the ranks with 99 % confidence; the aim is 1 %.
SKETCH_SIZE = 1000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_SCHEMA = ("metric string, frequency string, org string, year int, quarter int, month int, n long, minimum double, maximum double, sketch binary")


def summarise(values: DataFrame) -> DataFrame:
    """One summary per metric, frequency, organisation and period; rows without an organisation or a value are left out."""
    return (values.filter(F.col("org").isNotNull() & F.col("value").isNotNull()).groupBy(*GROUP, *PERIOD)
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("minimum"), F.max("value").alias("maximum"),
                 F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Number of values, extremes and quartiles per metric, frequency and organisation over all periods."""
    merged = summaries.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
                                           F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    return merged.select(*GROUP, "n", "minimum", *quartiles, "maximum")


def _any_of(periods: list[tuple]) -> Column:
    """Condition for rows of the given periods, in a form that reaches the scan."""
    same = [reduce(Column.__and__, [F.col(c).isNull() if v is None else F.col(c) == v for c, v in zip(PERIOD, period)]) for period in periods]
    return reduce(Column.__or__, same)


def refresh_summaries(spark: SparkSession, values: DataFrame, folder: str) -> DataFrame:
    """Add summaries of the periods of ``values`` that ``folder`` lacks, and return all of them.

    A period is written by one job that commits all of its files or none, so a run that stops is simply repeated.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(folder) if fsys.exists(spark, folder) else spark.createDataFrame([], SUMMARY_SCHEMA)
    # the calendar bounds the number of periods; only their columns are read here
    known = {tuple(r) for r in stored.select(*PERIOD).distinct().collect()}
    usable = values.filter(F.col("org").isNotNull() & F.col("value").isNotNull())
    missing = sorted({tuple(r) for r in usable.select(*PERIOD).distinct().collect()} - known, key=str)
    if missing:
        summarise(values.filter(_any_of(missing))).select(*[f.split()[0] for f in SUMMARY_SCHEMA.split(", ")]).write.mode("append").parquet(folder)
        stored = spark.read.schema(SUMMARY_SCHEMA).parquet(folder)
    return stored


def metric_distribution_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, extremes and approximate quartiles of every modelled performance metric per organisation.

    The summaries of this folder of tables stay under the shared directory and cover all metrics, so a metric that is
    configured later needs no second reading.
    """
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    stored = refresh_summaries(spark, read_table(spark, tables_dir, "metric_values"), shared_dir(spark, "panelkit", "distributions", key))
    wanted = read_table(spark, tables_dir, "metric_config").filter((F.trim(F.lower("domain")) == "performance") & (status_norm() == "modelled"))
    return merge_summaries(stored.join(wanted.select("metric"), "metric", "left_semi"))
