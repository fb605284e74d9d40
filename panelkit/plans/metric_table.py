"""The whole tidy table of regional metrics, built from the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.operators import geography as geo
from panelkit.operators import timeframe
from panelkit.plans.appointments import wait_shares_from_extract
from panelkit.plans.geography import band_population_shares, deprivation_quintile_shares
from panelkit.plans.health import bed_occupancy_regional, disease_register_prevalence, workforce_per_capita
from panelkit.plans.provider_returns import delayed_discharge_monthly, emergency_4hr_waits
from panelkit.session import checkpoint_table
from panelkit.sources import appointments as appt
from panelkit.sources.tables import METRIC_COLUMNS, read_table

COUNTS = ["metric", "year", "month", "org", "numerator", "denominator"]


def provider_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly 4-hour waits and delayed discharges per provider."""
    waits = emergency_4hr_waits(spark, tables_dir)
    delays = delayed_discharge_monthly(spark, tables_dir).withColumn("metric", F.lit("Delayed discharges"))
    return waits.select(COUNTS).unionByName(delays.select(COUNTS))


def regional_months(spark: SparkSession, tables_dir: str, partners: DataFrame) -> DataFrame:
    """Monthly metrics of regional bodies: the provider metrics by catchment, and appointment waits."""
    rows = checkpoint_table(provider_months(spark, tables_dir), spark, "provider-months")
    end_year = rows.agg(F.max("year")).first()[0] or 0
    proportions = geo.provider_proportions(read_table(spark, tables_dir, "catchment_shares"), read_table(spark, tables_dir, "area_lookup"),
                                           read_table(spark, tables_dir, "org_points"), end_year, partners=partners)
    proportions = checkpoint_table(proportions, spark, "catchment-proportions")
    moved = geo.apply_catchment(rows.withColumn("quarter", F.lit(None).cast("int")).withColumn("frequency", F.lit("monthly")), proportions)
    extract = appt.preferred_extract(read_table(spark, tables_dir, "appointment_counts"))
    shares, _ = wait_shares_from_extract(extract, read_table(spark, tables_dir, "org_records"))
    name = F.concat(F.lit("Proportion of attended GP appointments ("), "wait_group", F.lit(" wait time)"))
    return moved.select(COUNTS).unionByName(shares.withColumn("metric", name).select(COUNTS)).filter("org is not null")


def population_parts(parts: DataFrame, name) -> DataFrame:
    """Annual rows from populations by part (year, icb_code, population): each part out of the body's total."""
    total = F.sum("population").over(Window.partitionBy("year", "icb_code"))
    return parts.select(name.alias("metric"), "year", F.lit("annual").alias("frequency"), F.col("icb_code").alias("org"),
                        F.col("population").cast("double").alias("numerator"), total.cast("double").alias("denominator"))


def regional_metric_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits, discharges, appointments, beds, staff, disease, population and deprivation of every regional body.

    Values are in per cent, for staff per 100,000 people.  Rows without a regional body are left out.  The table is
    written under the shared directory and returned as written.
    """
    annual = F.lit("annual").alias("frequency")
    counts = ["year", "org", "numerator", "denominator"]
    staff = F.lit(100_000.0)
    # returns, beds and staff all borrow the catchments of the same neighbours, which are searched for once
    partners = geo.nearest_known_providers(read_table(spark, tables_dir, "org_points"), read_table(spark, tables_dir, "catchment_shares"))
    partners = checkpoint_table(partners, spark, "nearest-providers")
    parts = [
        timeframe.all_periods(checkpoint_table(regional_months(spark, tables_dir, partners), spark, "regional-months")).drop("value"),
        bed_occupancy_regional(spark, tables_dir, partners).drop("value"),
        disease_register_prevalence(spark, tables_dir).select(F.concat(F.lit("Disease prevalence ("), "disease_code", F.lit(")")).alias("metric"), annual, *counts),
        workforce_per_capita(spark, tables_dir, partners).select(F.col("staff_group").alias("metric"), annual, *counts, staff.alias("k")),
        population_parts(band_population_shares(spark, tables_dir), F.concat(F.lit("Proportion of population in age band ("), "band", F.lit(")"))),
        population_parts(deprivation_quintile_shares(spark, tables_dir), F.concat(F.lit("Population in deprivation quintile ("), "quintile", F.lit(")"))),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    names = read_table(spark, tables_dir, "org_records").groupBy(F.col("org_code").alias("org")).agg(F.min("name").alias("org_name"))
    rows = (rows.filter("org is not null").join(names, "org", "left")
            .withColumn("value", ratio("numerator", "denominator") * F.coalesce("k", F.lit(100.0))))
    return checkpoint_table(rows.select(METRIC_COLUMNS), spark, "regional-metrics")
