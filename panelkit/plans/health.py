"""Regional need and capacity: disease prevalence, staff and hospital beds per regional body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.operators import geography as geo
from panelkit.operators import timeframe
from panelkit.plans.workbooks import bed_occupancy_quarterly
from panelkit.session import checkpoint_table
from panelkit.sources import org_records as orgrec
from panelkit.sources.tables import read_table

# Register codes that count checks and risks, not people with a disease.
NO_DISEASE = ("BP", "CVDPP")
# Asthma lists start at age 6 in newer editions; the whole list keeps the series comparable.
WHOLE_LIST = ("AST",)
WHOLE_LIST_TYPE = "TOTAL"


def disease_prevalence(registers: DataFrame, regions: DataFrame) -> DataFrame:
    """People on disease registers per regional body, year and disease, in per cent of the practice lists.

    ``regions`` maps sub-areas to bodies (``org_code``, ``region_code``).  A practice year without a sub-area takes the
    practice's one from the closest other year, the later of two.  Rows without a count or a list are left out of both
    sums; exact repeats count once.
    """
    rows = registers.filter(~F.col("disease_code").isin(*NO_DISEASE)).distinct().withColumn("year", F.substring("financial_year", 1, 4).cast("int"))
    keys = ["practice_code", "year"]
    practices = rows.groupBy(*keys).agg(F.max("sub_area_code").alias("code"), F.max(F.when(F.col("list_type") == WHOLE_LIST_TYPE, F.col("list_size"))).alias("whole_list"))
    years = Window.partitionBy("practice_code").orderBy("year")
    later = F.first(F.when(F.col("code").isNotNull(), F.struct("year", "code")), True).over(years.rowsBetween(0, Window.unboundedFollowing))
    earlier = F.last(F.when(F.col("code").isNotNull(), F.struct("year", "code")), True).over(years.rowsBetween(Window.unboundedPreceding, 0))
    closest = F.when(later.isNull() | (F.col("year") - earlier["year"] < later["year"] - F.col("year")), earlier["code"]).otherwise(later["code"])
    practices = practices.withColumn("org_code", closest).drop("code")
    size = F.when(F.col("disease_code").isin(*WHOLE_LIST), F.coalesce("whole_list", "list_size")).otherwise(F.col("list_size"))
    return (rows.join(practices, keys).withColumn("size", size).filter("register_count is not null and size is not null")
            # practices are summed per sub-area before the map is joined
            .groupBy("disease_code", "year", "org_code").agg(F.sum("register_count").alias("n"), F.sum("size").alias("size"))
            .join(regions, "org_code").groupBy("disease_code", "year", F.col("region_code").alias("org"))
            .agg(F.sum("n").cast("double").alias("numerator"), F.sum("size").cast("double").alias("denominator"))
            .withColumn("value", ratio("numerator", "denominator", 100.0)))


def disease_register_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease prevalence per regional body and financial year from practice registers."""
    regions = orgrec.resolve_to_region(read_table(spark, tables_dir, "org_records")).filter("region_code is not null")
    regions = regions.groupBy("org_code").agg(F.min("region_code").alias("region_code"))
    return disease_prevalence(read_table(spark, tables_dir, "disease_registers"), regions)


def july_staff(staff: DataFrame) -> DataFrame:
    """Full-time equivalents per organisation, staff group and year, from the snapshot nearest July.

    Of two equally near snapshots the earlier one counts. Exact repeats count once and null totals not at all.
    """
    rows = (staff.filter((F.col("count_type") == "FTE") & F.col("total").isNotNull()).distinct()
            .select(F.regexp_replace(F.upper(F.trim("org_code")), "-X$", "").alias("org"), F.col("staff_group").alias("metric"),
                    F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month"), "total")
            .groupBy("org", "metric", "year", "month").agg(F.sum("total").alias("total")))
    nearest = F.min(F.struct(F.abs(F.col("month") - 7), "month", "total"))
    return rows.groupBy("org", "metric", "year").agg(nearest["total"].alias("numerator"))


def workforce_per_capita(spark: SparkSession, tables_dir: str, partners: DataFrame | None = None) -> DataFrame:
    """Staff (full-time equivalents) per 100,000 people by staff group, regional body and year.

    Provider staff move to regional bodies by catchment; staff of the bodies themselves are added. Every body and staff
    group has a row for each year of the series, with nulls where no snapshot exists. ``partners`` holds the nearest known
    providers, where these are known already.
    """
    staff = checkpoint_table(july_staff(read_table(spark, tables_dir, "staff_counts")), spark, "staff")
    end_year = staff.agg(F.max("year")).first()[0] or 0
    proportions = geo.provider_proportions(read_table(spark, tables_dir, "catchment_shares"), read_table(spark, tables_dir, "area_lookup"),
                                           read_table(spark, tables_dir, "org_points"), end_year, partners=partners)
    proportions = checkpoint_table(proportions, spark, "catchment-proportions")
    none = lambda kind: F.lit(None).cast(kind)
    rows = staff.select("metric", "year", none("int").alias("quarter"), none("int").alias("month"), F.lit("annual").alias("frequency"), "org",
                        "numerator", none("double").alias("denominator"))
    moved = geo.apply_catchment(rows.filter(~F.col("org").startswith("Q")), proportions).filter("org is not null")
    held = (moved.select("metric", "year", "org", "numerator").union(staff.filter(F.col("org").startswith("Q")).select("metric", "year", "org", "numerator"))
            .groupBy("metric", "year", "org").agg(F.sum("numerator").alias("numerator")))
    span = F.sequence(F.min("year").over(Window.partitionBy("metric")), F.max("year").over(Window.partitionBy("metric")))
    grid = held.select("metric", "org", span.alias("_years")).distinct().withColumn("year", F.explode("_years")).drop("_years")
    people = geo.body_populations(read_table(spark, tables_dir, "area_populations"), read_table(spark, tables_dir, "area_lookup"))
    return (grid.join(held, ["metric", "org", "year"], "left").join(people.withColumnRenamed("icb_code", "org"), ["year", "org"], "left")
            .select(F.col("metric").alias("staff_group"), "year", "org", "numerator", F.col("population").cast("double").alias("denominator"),
                    ratio("numerator", "population", 100_000.0).alias("value")))


BED_TOTAL = "Beds occupied (total)"


def regional_beds(quarterly: DataFrame) -> DataFrame:
    """Quarterly regional bed rows with their annual and total rows.

    Annual rows need all four quarters of some body. Totals add the overnight and day rows of a body and period.
    """
    columns = ["metric", "year", "quarter", "frequency", "org", "numerator", "denominator"]
    annual = timeframe.quarterly_to_annual(quarterly, how="sum").withColumn("quarter", F.lit(None).cast("int"))
    rows = quarterly.select(*columns).unionByName(annual.select(*columns))
    total = (rows.groupBy("year", "quarter", "frequency", "org").agg(F.sum("numerator").alias("numerator"), F.sum("denominator").alias("denominator"))
             .withColumn("metric", F.lit(BED_TOTAL)))
    return rows.unionByName(total.select(*columns)).withColumn("value", ratio("numerator", "denominator", 100.0))


def bed_occupancy_regional(spark: SparkSession, tables_dir: str, partners: DataFrame | None = None) -> DataFrame:
    """Overnight, day and total bed occupancy per regional body, quarterly and annual.

    ``partners`` holds the nearest known providers, where these are known already.
    """
    beds = bed_occupancy_quarterly(spark, tables_dir).select("metric", "year", "quarter", F.lit(None).cast("int").alias("month"),
                                                             F.lit("quarterly").alias("frequency"), "org", "numerator", "denominator")
    beds = checkpoint_table(beds, spark, "beds")
    end_year = beds.agg(F.max("year")).first()[0] or 0
    proportions = geo.provider_proportions(read_table(spark, tables_dir, "catchment_shares"), read_table(spark, tables_dir, "area_lookup"),
                                           read_table(spark, tables_dir, "org_points"), end_year, partners=partners)
    proportions = checkpoint_table(proportions, spark, "catchment-proportions")
    return regional_beds(checkpoint_table(geo.apply_catchment(beds, proportions).filter("org is not null"), spark, "regional-beds"))
