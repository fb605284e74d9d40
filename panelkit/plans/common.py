"""Shared inputs of the jobs: configured metrics and the default modelling target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.tables import read_table

# SQL form of the default target: the 'modelled' metric with the most
# non-null annual regional values, then the most non-null values overall,
# then the smallest name.
DEFAULT_TARGET_SQL = """
SELECT c.metric
FROM metric_config c
LEFT JOIN metric_values v ON v.metric = c.metric AND v.value IS NOT NULL
WHERE lower(trim(c.status)) = 'modelled'
GROUP BY c.metric
ORDER BY count(CASE WHEN v.frequency = 'annual' AND v.org LIKE 'Q%' THEN 1 END) DESC,
         count(v.value) DESC, c.metric
LIMIT 1
"""


def status_norm(col: str = "status"):
    """Configuration status trimmed and case-folded."""
    return F.lower(F.trim(F.col(col)))


def configured_metrics(config: DataFrame) -> DataFrame:
    """Configuration rows whose status is 'include' or 'modelled'."""
    return config.filter(status_norm().isin("include", "modelled"))


def default_target(spark: SparkSession, tables_dir: str) -> str | None:
    """Name of the default modelling target (see ``DEFAULT_TARGET_SQL``).

    The configuration table is small; the counts are computed by Spark and
    only the one winning name reaches the driver.
    """
    config = read_table(spark, tables_dir, "metric_config")
    values = (read_table(spark, tables_dir, "metric_values")
              .filter(F.col("value").isNotNull())
              .groupBy("metric")
              .agg(F.count(F.when((F.col("frequency") == "annual") & F.col("org").startswith("Q"), 1)).alias("n_annual"),
                   F.count(F.lit(1)).alias("n_all")))
    row = (config.filter(status_norm() == "modelled")
           .join(values, "metric", "left")
           .select("metric", F.coalesce("n_annual", F.lit(0)).alias("n_annual"),
                   F.coalesce("n_all", F.lit(0)).alias("n_all"))
           .orderBy(F.desc("n_annual"), F.desc("n_all"), F.asc("metric"))
           .first())
    return row["metric"] if row else None


# SQL form of the default panel target: the configured metric with the most
# non-null annual regional values, then the most of any frequency, from which
# the panel makes annual ones ('modelled' first on ties), then the smallest name.
DEFAULT_PANEL_TARGET_SQL = """
SELECT c.metric
FROM metric_config c
LEFT JOIN metric_values v ON v.metric = c.metric AND v.value IS NOT NULL
     AND v.org LIKE 'Q%'
WHERE lower(trim(c.status)) IN ('include', 'modelled')
GROUP BY c.metric, c.status
ORDER BY count(CASE WHEN v.frequency = 'annual' THEN 1 END) DESC, count(v.value) DESC, CASE WHEN lower(trim(c.status)) = 'modelled' THEN 0 ELSE 1 END, c.metric
LIMIT 1
"""


def default_panel_target(spark: SparkSession, tables_dir: str) -> str | None:
    """Name of the default target of the annual regional panel (see ``DEFAULT_PANEL_TARGET_SQL``)."""
    config = configured_metrics(read_table(spark, tables_dir, "metric_config"))
    values = (read_table(spark, tables_dir, "metric_values")
              .filter(F.col("value").isNotNull() & F.col("org").startswith("Q"))
              .groupBy("metric").agg(F.count(F.when(F.col("frequency") == "annual", 1)).alias("n"), F.count(F.lit(1)).alias("n_all")))
    row = (config.join(values, "metric", "left")
           .select("metric", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_all", F.lit(0)).alias("n_all"),
                   F.when(status_norm() == "modelled", 0).otherwise(1).alias("_m"))
           .orderBy(F.desc("n"), F.desc("n_all"), F.asc("_m"), F.asc("metric"))
           .first())
    return row["metric"] if row else None
