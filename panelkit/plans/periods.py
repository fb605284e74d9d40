"""Period jobs over the tidy metric table: completeness, roll-ups, gates, snapshots.

Each job reads ``metric_values`` from a table folder (exact repeated rows
once) and returns the rolled table.  The SQL constants state the same results
for DuckDB over views named after the tables; the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import timeframe
from panelkit.plans.common import DEFAULT_TARGET_SQL, default_target
from panelkit.sources.tables import metric_values


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_values(spark, tables_dir).filter(F.col("frequency") == "monthly")


def _quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_values(spark, tables_dir).filter(F.col("frequency") == "quarterly")


def complete_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows of financial quarters that at least one org has complete."""
    return (timeframe.keep_complete_quarters(_monthly(spark, tables_dir))
            .select("metric", "year", "month", "fin_year", "quarter", "org", "numerator", "denominator", "value"))


def monthly_to_quarterly_mean(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """Complete financial quarters, numerator and denominator averaged over months."""
    return timeframe.monthly_to_quarterly(_monthly(spark, tables_dir), how="mean", k=k)


def monthly_to_quarterly_sum(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """Complete financial quarters, numerator and denominator summed over months."""
    return timeframe.monthly_to_quarterly(_monthly(spark, tables_dir), how="sum", k=k)


def monthly_to_annual_mean(spark: SparkSession, tables_dir: str, year_type: str = "financial",
                           k: float = 1.0) -> DataFrame:
    """Complete years, numerator and denominator averaged over months."""
    return timeframe.monthly_to_annual(_monthly(spark, tables_dir), how="mean", year_type=year_type, k=k)


def monthly_to_annual_sum(spark: SparkSession, tables_dir: str, year_type: str = "financial",
                          k: float = 1.0) -> DataFrame:
    """Complete years, numerator and denominator summed over months."""
    return timeframe.monthly_to_annual(_monthly(spark, tables_dir), how="sum", year_type=year_type, k=k)


def quarterly_to_annual_mean(spark: SparkSession, tables_dir: str, year_type: str = "financial",
                             k: float = 1.0) -> DataFrame:
    """Years with four quarters, numerator and denominator averaged (quarter 4 to next year)."""
    return timeframe.quarterly_to_annual(_quarterly(spark, tables_dir), how="mean", year_type=year_type, k=k)


def quarterly_to_annual_sum(spark: SparkSession, tables_dir: str, year_type: str = "financial",
                            k: float = 1.0) -> DataFrame:
    """Years with four quarters, numerator and denominator summed (quarter 4 to next year)."""
    return timeframe.quarterly_to_annual(_quarterly(spark, tables_dir), how="sum", year_type=year_type, k=k)


def full_year_gate(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """All metric rows of the years in which the target has a full year of data."""
    target = target or default_target(spark, tables_dir)
    rows = metric_values(spark, tables_dir)
    if target is None:
        return rows.limit(0).drop("org_name")
    return timeframe.full_year_gate(rows, target).drop("org_name")


def nearest_july_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric, org and calendar year the monthly row(s) nearest July, stamped month 7."""
    return timeframe.nearest_month_snapshot(_monthly(spark, tables_dir), target_month=7)


_MONTHLY_CTE = """
m AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
      FROM metric_values WHERE frequency = 'monthly'),
r AS (SELECT metric, year, month, org, numerator, denominator, value,
             CAST(CASE WHEN month <= 3 THEN year - 1 ELSE year END AS INTEGER) AS fin_year,
             CAST(((month + 8) % 12) // 3 + 1 AS INTEGER) AS quarter FROM m)
"""

COMPLETE_PERIODS_SQL = f"""
WITH {_MONTHLY_CTE},
c AS (SELECT DISTINCT metric, fin_year, quarter FROM r GROUP BY metric, fin_year, quarter, org
      HAVING count(DISTINCT month) = 3)
SELECT metric, year, month, fin_year, quarter, org, numerator, denominator, value
FROM r SEMI JOIN c USING (metric, fin_year, quarter)
"""


def _rollup_sql(period_select: str, with_quarter: bool, sub: str, n: int, agg: str, frequency: str,
                source: str) -> str:
    """Roll-up SQL: aggregate per (metric, y[, quarter], org), keep periods some org has complete."""
    num = "coalesce(sum(numerator), 0)" if agg == "sum" else "avg(numerator)"
    den = "coalesce(sum(denominator), 0)" if agg == "sum" else "avg(denominator)"
    group = "y, quarter" if with_quarter else "y"
    quarter = "g.quarter, " if with_quarter else ""
    return f"""
WITH {source},
p AS (SELECT *, {period_select} FROM r),
g AS (SELECT metric, {group}, org, count(DISTINCT {sub}) AS n, {num} AS numerator, {den} AS denominator
      FROM p GROUP BY metric, {group}, org),
c AS (SELECT DISTINCT metric, {group} FROM g WHERE n = {n})
SELECT g.metric, g.y AS year, {quarter}g.org, '{frequency}' AS frequency,
       g.numerator, g.denominator, g.numerator / nullif(g.denominator, 0) AS value
FROM g SEMI JOIN c USING (metric, {group})
"""


_QUARTERLY_CTE = """
r AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
      FROM metric_values WHERE frequency = 'quarterly')
"""
_Q4_NEXT_YEAR = "CAST(CASE WHEN quarter = 4 THEN year + 1 ELSE year END AS INTEGER) AS y"

MONTHLY_TO_QUARTERLY_MEAN_SQL = _rollup_sql("fin_year AS y", True, "month", 3, "mean", "quarterly", _MONTHLY_CTE)
MONTHLY_TO_QUARTERLY_SUM_SQL = _rollup_sql("fin_year AS y", True, "month", 3, "sum", "quarterly", _MONTHLY_CTE)
MONTHLY_TO_ANNUAL_MEAN_SQL = _rollup_sql("fin_year AS y", False, "month", 12, "mean", "annual", _MONTHLY_CTE)
MONTHLY_TO_ANNUAL_SUM_SQL = _rollup_sql("fin_year AS y", False, "month", 12, "sum", "annual", _MONTHLY_CTE)
QUARTERLY_TO_ANNUAL_MEAN_SQL = _rollup_sql(_Q4_NEXT_YEAR, False, "quarter", 4, "mean", "annual", _QUARTERLY_CTE)
QUARTERLY_TO_ANNUAL_SUM_SQL = _rollup_sql(_Q4_NEXT_YEAR, False, "quarter", 4, "sum", "annual", _QUARTERLY_CTE)

FULL_YEAR_GATE_SQL = f"""
WITH target AS ({DEFAULT_TARGET_SQL}),
d AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
      FROM metric_values),
full_years AS (
  SELECT year FROM d WHERE metric = (SELECT metric FROM target)
  GROUP BY year
  HAVING count(DISTINCT CASE WHEN frequency = 'monthly' THEN month END) = 12
      OR count(DISTINCT CASE WHEN frequency = 'quarterly' THEN quarter END) = 4)
SELECT metric, year, quarter, month, frequency, org, numerator, denominator, value
FROM d WHERE year IN (SELECT year FROM full_years)
"""

NEAREST_JULY_SNAPSHOT_SQL = """
WITH m AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
           FROM metric_values WHERE frequency = 'monthly' AND month IS NOT NULL),
d AS (SELECT *, abs(month - 7) AS dist, min(abs(month - 7)) OVER (PARTITION BY metric, org, year) AS best FROM m)
SELECT metric, year, org, 7 AS month, month AS source_month, numerator, denominator, value
FROM d WHERE dist = best
"""
