"""End-to-end regional metric jobs: provider returns to regional monthly, quarterly and annual rows.

Each job builds a monthly provider series from the cleaned returns, moves it
to regional bodies through catchment proportions (providers without a
catchment borrow the proportions of their nearest known providers), rolls the
regional months into complete financial quarters and years, and stacks the
three frequencies as rows of the tidy metric table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import geography as geo
from panelkit.operators import timeframe
from panelkit.functions import ratio
from panelkit.plans.provider_returns import delayed_discharge_monthly, emergency_4hr_waits
from panelkit.plans.workbooks import bed_occupancy_quarterly
from panelkit.session import checkpoint_table
from panelkit.sources.tables import METRIC_COLUMNS, read_table

DELAYED_DISCHARGE_METRIC = "Delayed discharges as a percentage of patients ready to leave"


def regional_rollup(spark: SparkSession, tables_dir: str, monthly: DataFrame, how: str, k: float) -> DataFrame:
    """Monthly provider rows allocated to regional bodies, with quarterly and annual roll-ups stacked.

    ``monthly``: metric, year, month, org (provider), numerator, denominator.
    ``how`` rolls months into quarters and years ('sum' for counts, 'mean'
    for daily averages); values are ``numerator / denominator * k``.
    Provider-months without catchment proportions become one row per period
    with a null org and zero counts: their activity is in no body's figures.
    """
    # the provider series (providers x months) and its regional form (bodies x
    # months) are small aggregates, each used several times below: they are
    # written once instead of re-reading and re-cleaning the returns
    rows = checkpoint_table(monthly.select("metric", "year", "month", "org", "numerator", "denominator")
                            .withColumn("quarter", F.lit(None).cast("int"))
                            .withColumn("frequency", F.lit("monthly")), spark, "provider-months")
    end_year = rows.agg(F.max("year")).first()[0] or 0
    props = geo.provider_proportions(read_table(spark, tables_dir, "catchment_shares"),
                                     read_table(spark, tables_dir, "area_lookup"),
                                     read_table(spark, tables_dir, "org_points"), end_year)
    regional = checkpoint_table(geo.apply_catchment(rows, props, k), spark, "regional-months")
    regional_rows = regional.select("metric", "year", "month", "org", "numerator", "denominator", "value")
    quarterly = timeframe.monthly_to_quarterly(regional_rows, how=how, k=k)
    annual = timeframe.monthly_to_annual(regional_rows, how=how, k=k)
    cols = [c for c in METRIC_COLUMNS if c != "org_name"]
    return (regional.select(*cols)
            .unionByName(quarterly.withColumn("month", F.lit(None).cast("int")).select(*cols))
            .unionByName(annual.withColumn("month", F.lit(None).cast("int"))
                         .withColumn("quarter", F.lit(None).cast("int")).select(*cols)))


def emergency_4hr_waits_regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of emergency attendances seen within four hours per regional body: monthly, quarterly, annual."""
    return regional_rollup(spark, tables_dir, emergency_4hr_waits(spark, tables_dir), how="sum", k=100.0)


def delayed_discharge_regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delayed discharges as a share of patients ready to leave per regional body: monthly, quarterly, annual."""
    monthly = delayed_discharge_monthly(spark, tables_dir).withColumn("metric", F.lit(DELAYED_DISCHARGE_METRIC))
    return regional_rollup(spark, tables_dir, monthly, how="mean", k=100.0)


# Ten-year population bands that make up the population aged 60 and over.
AGED_60_PLUS_BANDS = ["60-69", "70-79", "80-89", "90+"]


def population_aged_60_plus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population aged 60 and over per (year, regional body), from small-area populations."""
    bands = geo.band_populations(read_table(spark, tables_dir, "area_populations"),
                                 read_table(spark, tables_dir, "area_lookup"))
    return (bands.filter(F.col("band").isin(*AGED_60_PLUS_BANDS))
            .groupBy("year", F.col("icb_code").alias("org")).agg(F.sum("population").cast("double").alias("population")))


def beds_per_1000_aged_60_plus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied overnight and day beds per 1,000 people aged 60 and over, per regional body and quarter.

    Provider bed counts from the bed workbooks move to regional bodies
    through catchment proportions; the population of a financial year is the
    mid-year population of the calendar year it starts in.  Quarters of years
    without a population estimate are left out.
    """
    beds = checkpoint_table(
        bed_occupancy_quarterly(spark, tables_dir)
        .select(F.concat(F.col("metric"), F.lit(" per 1,000 aged 60+")).alias("metric"), "year", "quarter",
                F.lit(None).cast("int").alias("month"), F.lit("quarterly").alias("frequency"), "org",
                "numerator", F.lit(None).cast("double").alias("denominator")), spark, "provider-beds")
    end_year = beds.agg(F.max("year")).first()[0] or 0
    props = geo.provider_proportions(read_table(spark, tables_dir, "catchment_shares"),
                                     read_table(spark, tables_dir, "area_lookup"),
                                     read_table(spark, tables_dir, "org_points"), end_year)
    regional = geo.apply_catchment(beds, props).filter(F.col("org").isNotNull())
    # bodies x years: a small table
    pops = F.broadcast(population_aged_60_plus(spark, tables_dir))
    return (regional.select("metric", "year", "quarter", "frequency", "org", "numerator")
            .join(pops, ["year", "org"])
            .select("metric", "year", "quarter", "frequency", "org", "numerator",
                    F.col("population").alias("denominator"),
                    ratio("numerator", "population", 1000.0).alias("value")))
