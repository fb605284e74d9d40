"""Waiting times per regional body from published workbooks of referrals and cancer treatments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import timeframe
from panelkit.plans.geography import ORG_TO_REGION_SQL
from panelkit.plans.workbooks import WORKBOOK_CELLS_BY_LAYOUT_SQL
from panelkit.session import checkpoint_table
from panelkit.sources import org_records as orgrec
from panelkit.sources.layouts import WAIT_LAYOUTS, read_layouts
from panelkit.sources.tables import METRIC_COLUMNS, read_table

# Rows with these words in their name are totals or no commissioner of a region.
NO_COMMISSIONER = ("NATIONAL TOTAL", "COMMISSIONING HUB", "LHB", "UNKNOWN")
WEEKS = (18, 52, 65)
ALL_PATHWAYS = "Total number of incomplete pathways"
REFERRAL_METRIC = "Proportion of incomplete pathways greater than {} weeks from referral"
CANCER_METRIC = "Proportion of suspected cancer or referral to first definitive treatment that are longer than 62 days wait"


def long_waits(rows: DataFrame) -> DataFrame:
    """Treatments or pathways beyond each threshold (``numerator``) of all (``denominator``), per metric, month and commissioner.

    ``rows`` are cells as ``read_layouts`` gives them. A workbook with a sheet for regional bodies repeats it by sub-area in
    the other one, which is then left out. Cells that are missing count as 0.
    """
    rows = rows.filter(F.col("org").isNotNull() & ~F.coalesce(F.col("org_name").rlike("|".join(NO_COMMISSIONER)), F.lit(False)))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("value"))), F.lit(0.0))
    header, key = F.col("header"), ["org", "period"]
    week = F.regexp_extract("header", r"^>\d+-(\d+)$", 1).try_cast("int")
    referrals = (rows.filter(F.col("sheet").isin("ICB", "Commissioner") & (F.col("part") == "Total"))
                 .groupBy("org", "period").agg(total(header == ALL_PATHWAYS).alias("denominator"), *[total(week <= n).alias(f"within_{n}") for n in WEEKS]))
    thresholds = F.explode(F.array(*[F.struct(F.lit(REFERRAL_METRIC.format(n)).alias("metric"), F.col(f"within_{n}").alias("within")) for n in WEEKS]))
    cancer = (rows.filter(F.col("sheet").startswith("62-DAY")).groupBy(*key)
              .agg(total(header == "Total Treated").alias("denominator"), total(header == "Within Standard").alias("within")))
    both = (referrals.select(*key, "denominator", thresholds.alias("t")).select("t.metric", *key, "denominator", "t.within")
            .unionByName(cancer.withColumn("metric", F.lit(CANCER_METRIC))))
    return both.select("metric", F.year("period").alias("year"), F.month("period").alias("month"), "org",
                       (F.col("denominator") - F.col("within")).alias("numerator"), "denominator")


def waiting_times_regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of long waits per regional body by month, complete financial quarter and complete year, written as a table.

    A commissioner that belongs to several bodies counts in full for each; one without a body is left out.
    """
    cells = read_table(spark, tables_dir, "wait_cells")
    with_bodies = cells.filter(F.col("sheet") == "ICB").select("workbook", F.lit("Commissioner").alias("sheet")).distinct()
    rows = read_layouts(cells, WAIT_LAYOUTS).join(with_bodies, ["workbook", "sheet"], "left_anti")
    bodies = orgrec.resolve_to_region(read_table(spark, tables_dir, "org_records")).filter("region_code is not null")
    # commissioners are summed per month before the map is joined
    monthly = (long_waits(rows).join(bodies.select(F.col("org_code").alias("org"), "region_code"), "org")
               .groupBy("metric", "year", "month", F.col("region_code").alias("org"))
               .agg(F.sum("numerator").alias("numerator"), F.sum("denominator").alias("denominator")))
    every = timeframe.all_periods(checkpoint_table(monthly, spark, "monthly-waits"), k=100.0)
    return checkpoint_table(every.select(*[c for c in METRIC_COLUMNS if c != "org_name"]), spark, "regional-waits")


_WAITING_MONTHS_SQL = f"""
c AS ({WORKBOOK_CELLS_BY_LAYOUT_SQL}),
r AS (SELECT *, TRY_CAST(regexp_extract(header, '^>[0-9]+-([0-9]+)$', 1) AS INTEGER) AS week FROM c
      WHERE org IS NOT NULL AND NOT coalesce(regexp_matches(org_name, 'NATIONAL TOTAL|COMMISSIONING HUB|LHB|UNKNOWN'), false)),
per_org AS (
    SELECT 'Proportion of incomplete pathways greater than ' || n || ' weeks from referral' AS metric, period, org,
           coalesce(sum(value) FILTER (header = 'Total number of incomplete pathways'), 0) AS d, coalesce(sum(value) FILTER (week <= n), 0) AS within
    FROM r, (VALUES (18), (52), (65)) w(n)
    WHERE part = 'Total' AND (sheet = 'ICB' OR sheet = 'Commissioner' AND workbook NOT IN (SELECT workbook FROM wait_cells WHERE sheet = 'ICB')) GROUP BY ALL
    UNION ALL
    SELECT 'Proportion of suspected cancer or referral to first definitive treatment that are longer than 62 days wait', period, org,
           coalesce(sum(value) FILTER (header = 'Total Treated'), 0), coalesce(sum(value) FILTER (header = 'Within Standard'), 0)
    FROM r WHERE sheet LIKE '62-DAY%' GROUP BY ALL),
months AS (SELECT metric, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, region_code AS org, sum(d - within) AS n, sum(d) AS d
           FROM per_org JOIN ({ORG_TO_REGION_SQL}) b ON b.org_code = per_org.org WHERE region_code IS NOT NULL GROUP BY ALL)
"""

WAITING_TIMES_REGIONAL_SQL = f"""
WITH {_WAITING_MONTHS_SQL},
quarters AS (SELECT metric, CASE WHEN month <= 3 THEN year - 1 ELSE year END AS year, (month + 8) % 12 // 3 + 1 AS quarter, org, sum(n) AS n, sum(d) AS d,
                    count(*) AS held FROM months GROUP BY ALL),
years AS (SELECT metric, year, org, sum(n) AS n, sum(d) AS d, count(*) AS held FROM months GROUP BY ALL),
every AS (SELECT metric, year, NULL AS quarter, month, 'monthly' AS frequency, org, n, d FROM months
          UNION ALL SELECT metric, year, quarter, NULL, 'quarterly', org, n, d FROM quarters QUALIFY max(held) OVER (PARTITION BY metric, year, quarter) = 3
          UNION ALL SELECT metric, year, NULL, NULL, 'annual', org, n, d FROM years QUALIFY max(held) OVER (PARTITION BY metric, year) = 12)
SELECT metric, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, month, frequency, org, n AS numerator, d AS denominator,
       100.0 * n / nullif(d, 0) AS value
FROM every
"""
