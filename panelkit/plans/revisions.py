"""Re-published sources: keep rows that a newer release no longer carries.

Publishers re-issue their files; a newer release can drop rows that an earlier
one held (a provider merged away, a withdrawn month).  The jobs here compare
the newest release with the output built from earlier releases and carry the
vanished rows over, marked as retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.recode import retain_history
from panelkit.plans.provider_returns import CLEAN_CTE
from panelkit.sources.provider_returns import CLEAN_COLUMNS, KEY_COLUMNS, parse_rows, split_parsed
from panelkit.sources.tables import read_table


def _release_month():
    return F.date_trunc("month", F.col("published_at"))


def tag_releases(raw: DataFrame) -> DataFrame:
    """Raw rows with ``_is_new``: true for rows of their dataset's newest release month.

    The newest month per dataset comes from a grouped maximum (a handful of
    rows, one per dataset) broadcast back to the rows, so no dataset's rows
    are gathered in one task.
    """
    newest = raw.groupBy("dataset").agg(F.max(_release_month()).alias("_newest"))
    return (raw.join(F.broadcast(newest), "dataset")
            .withColumn("_is_new", _release_month() >= F.col("_newest"))
            .drop("_newest"))


def latest_release_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of each dataset's newest release month, rows of its earlier releases)."""
    tagged = tag_releases(raw)
    cols = raw.columns
    return (tagged.filter(F.col("_is_new")).select(*cols), tagged.filter(~F.col("_is_new")).select(*cols))


def retained_returns(raw: DataFrame) -> DataFrame:
    """Cleaned rows of the newest release plus earlier cleaned rows that it dropped.

    Both releases are cleaned in one pass over the raw rows: the latest
    publication per key is taken within each release.  Columns: the cleaned
    provider-return columns and ``origin`` ('current' for rows of the newest
    release, 'retained' for carried-over rows).
    """
    good, _ = split_parsed(parse_rows(tag_releases(raw)))
    latest = F.max("published_at").over(Window.partitionBy("_is_new", *KEY_COLUMNS))
    clean = good.withColumn("_latest", latest).filter(F.col("published_at") == F.col("_latest"))
    current = (clean.filter(F.col("_is_new")).select(*CLEAN_COLUMNS)
               .withColumn("origin", F.lit("current")))
    previous = (clean.filter(~F.col("_is_new")).select(*CLEAN_COLUMNS)
                .withColumn("origin", F.lit("retained")))
    return retain_history(previous, current, KEY_COLUMNS)


def history_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider returns of the newest release with rows that vanished from it carried over."""
    return retained_returns(read_table(spark, tables_dir, "provider_returns"))


def _release_cte() -> str:
    """The cleaning statement with each raw row tagged by release (newest month per dataset or earlier)."""
    tagged = ("d AS (SELECT DISTINCT r.*, date_trunc('month', r.published_at) >= nw.newest AS is_new "
              "FROM provider_returns r JOIN (SELECT dataset, max(date_trunc('month', published_at)) AS newest "
              "FROM provider_returns GROUP BY dataset) nw USING (dataset))")
    cte = CLEAN_CTE
    for old, new in [
        ("d AS (SELECT DISTINCT * FROM provider_returns)", tagged),
        ("CAST(per.dd AS INTEGER) AS day, measure, value, published_at", "CAST(per.dd AS INTEGER) AS day, measure, value, published_at, is_new"),
        ("OVER (PARTITION BY dataset, provider, year, month, day, measure)", "OVER (PARTITION BY is_new, dataset, provider, year, month, day, measure)"),
    ]:
        if old not in cte:
            raise ValueError(f"cleaning statement lacks: {old}")
        cte = cte.replace(old, new)
    return cte


HISTORY_RETENTION_SQL = f"""
WITH {_release_cte()},
cur AS (SELECT dataset, provider, year, month, day, measure, value, published_at FROM clean WHERE is_new),
old AS (SELECT dataset, provider, year, month, day, measure, value, published_at FROM clean WHERE NOT is_new)
SELECT *, 'current' AS origin FROM cur
UNION ALL
SELECT *, 'retained' AS origin FROM old o
WHERE NOT EXISTS (SELECT 1 FROM cur c
                  WHERE c.dataset IS NOT DISTINCT FROM o.dataset AND c.provider IS NOT DISTINCT FROM o.provider
                    AND c.year IS NOT DISTINCT FROM o.year AND c.month IS NOT DISTINCT FROM o.month
                    AND c.day IS NOT DISTINCT FROM o.day AND c.measure IS NOT DISTINCT FROM o.measure)
"""
