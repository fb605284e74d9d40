"""Time-frequency operators on the tidy metric table.

Monthly rows carry a calendar year and month; quarterly rows a financial year
and quarter (April = quarter 1); annual rows a year only.  Roll-ups keep a
coarse period only when it is complete, and a (metric, period) counts as
complete for every org as soon as one org (a null org counts as one) has all
of its sub-periods.

Each roll-up aggregates the rows once (partial aggregation happens before the
shuffle on the group key) and decides completeness over the much smaller
aggregated frame, so raw rows are shuffled a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import fin_quarter, fin_year, mean_or_null, ratio, sum_or_zero


def with_financial_quarter(monthly: DataFrame) -> DataFrame:
    """Attach ``fin_year`` and ``quarter`` (financial) to monthly rows."""
    return (monthly
            .withColumn("fin_year", fin_year("year", "month"))
            .withColumn("quarter", fin_quarter("month")))


def keep_complete_quarters(monthly: DataFrame) -> DataFrame:
    """Monthly rows of the financial quarters that at least one org has complete.

    Returns every row (of every org) whose (metric, financial year, quarter)
    has all three months for some org, with ``fin_year`` and ``quarter`` attached.
    """
    rows = with_financial_quarter(monthly)
    complete = (rows.groupBy("metric", "fin_year", "quarter", "org")
                .agg(F.count_distinct("month").alias("n_months"))
                .filter(F.col("n_months") == 3)
                .select("metric", "fin_year", "quarter")
                .distinct())
    return rows.join(complete, ["metric", "fin_year", "quarter"], "left_semi")


def _aggregate_complete(rows: DataFrame, period: list[str], sub_period: str, n_expected: int,
                        how: str, k: float) -> DataFrame:
    if how not in ("sum", "mean"):
        raise ValueError("how must be 'sum' or 'mean'")
    agg = sum_or_zero if how == "sum" else mean_or_null
    keys = ["metric", *period, "org"]
    grouped = (rows.groupBy(*keys)
               .agg(F.count_distinct(sub_period).alias("_n"),
                    agg("numerator").alias("numerator"),
                    agg("denominator").alias("denominator")))
    # completeness is decided per (metric, period) over the aggregated rows
    any_complete = F.max((F.col("_n") == n_expected).cast("int")).over(Window.partitionBy("metric", *period))
    return (grouped
            .withColumn("_complete", any_complete)
            .filter(F.col("_complete") == 1)
            .withColumn("value", ratio("numerator", "denominator", k))
            .drop("_n", "_complete"))


def monthly_to_quarterly(monthly: DataFrame, how: str = "sum", k: float = 1.0) -> DataFrame:
    """Roll monthly rows to financial quarters (sum ignoring nulls, or mean).

    Output: metric, year (financial), quarter, org, frequency='quarterly',
    numerator, denominator, value = numerator / denominator * k.
    """
    rows = with_financial_quarter(monthly).withColumn("year", F.col("fin_year"))
    out = _aggregate_complete(rows, ["year", "quarter"], "month", 3, how, k)
    return out.select("metric", "year", "quarter", "org", F.lit("quarterly").alias("frequency"),
                      "numerator", "denominator", "value")


def monthly_to_annual(monthly: DataFrame, how: str = "sum", year_type: str = "financial",
                      k: float = 1.0) -> DataFrame:
    """Roll monthly rows to years; ``year_type='financial'`` moves January-March back a year."""
    if year_type not in ("financial", "calendar"):
        raise ValueError("year_type must be 'financial' or 'calendar'")
    year = fin_year("year", "month") if year_type == "financial" else F.col("year")
    rows = monthly.withColumn("year", year)
    out = _aggregate_complete(rows, ["year"], "month", 12, how, k)
    return out.select("metric", "year", "org", F.lit("annual").alias("frequency"),
                      "numerator", "denominator", "value")


def quarterly_to_annual(quarterly: DataFrame, how: str = "sum", year_type: str = "financial",
                        k: float = 1.0) -> DataFrame:
    """Roll quarterly rows to years; quarter 4 always counts to ``year + 1``.

    ``year_type`` only labels the output: the shift of quarter 4 happens for
    both values, as the published quarterly series use financial quarters.
    """
    if year_type not in ("financial", "calendar"):
        raise ValueError("year_type must be 'financial' or 'calendar'")
    rows = quarterly.withColumn("year", F.when(F.col("quarter") == 4, F.col("year") + 1)
                                .otherwise(F.col("year")).cast("int"))
    out = _aggregate_complete(rows, ["year"], "quarter", 4, how, k)
    return out.select("metric", "year", "org", F.lit("annual").alias("frequency"),
                      "numerator", "denominator", "value")


def all_periods(monthly: DataFrame, how: str = "sum", year_type: str = "calendar", k: float = 1.0) -> DataFrame:
    """Monthly rows stacked with their complete financial quarters and years.

    ``quarter`` and ``month`` are null where a frequency has none.
    """
    months = monthly.select("metric", "year", F.lit(None).cast("int").alias("quarter"), "month", F.lit("monthly").alias("frequency"), "org",
                            "numerator", "denominator", ratio("numerator", "denominator", k).alias("value"))
    return (months.unionByName(monthly_to_quarterly(monthly, how, k), allowMissingColumns=True)
            .unionByName(monthly_to_annual(monthly, how, year_type, k), allowMissingColumns=True))


def full_year_gate(metrics: DataFrame, target: str) -> DataFrame:
    """Rows of all metrics in the years where ``target`` has a full year.

    A year is full when the target has all 12 months of it (monthly rows) or
    all 4 quarters (quarterly rows), over any orgs.
    """
    t = metrics.filter(F.col("metric") == target)
    full = (t.groupBy("year")
            .agg(F.count_distinct(F.when(F.col("frequency") == "monthly", F.col("month"))).alias("n_months"),
                 F.count_distinct(F.when(F.col("frequency") == "quarterly", F.col("quarter"))).alias("n_quarters"))
            .filter((F.col("n_months") == 12) | (F.col("n_quarters") == 4))
            .select("year"))
    # one row per year at most: a bounded broadcast
    return metrics.join(F.broadcast(full), "year", "left_semi").select(*metrics.columns)


def nearest_month_snapshot(monthly: DataFrame, target_month: int = 7) -> DataFrame:
    """One yearly snapshot per metric and org: the month(s) closest to ``target_month``.

    Ties (e.g. June and August without July) keep both rows; kept rows are
    stamped with ``month = target_month`` and keep their own in ``source_month``.
    """
    dist = F.abs(F.col("month") - target_month)
    best = F.min(dist).over(Window.partitionBy("metric", "org", "year"))
    return (monthly.filter(F.col("month").isNotNull())
            .withColumn("_d", dist).withColumn("_best", best)
            .filter(F.col("_d") == F.col("_best"))
            .select("metric", "year", "org", F.lit(target_month).cast("int").alias("month"),
                    F.col("month").alias("source_month"), "numerator", "denominator", "value"))
