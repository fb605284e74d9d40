"""Geography and allocation operators.

Provider-level values move to regional bodies through catchment proportions
(the share of a provider's patients living in each body), statistical-area
populations roll up to bodies through the small-area lookup, and old area
codes map to new ones.  Lookups derived here are small (bounded by the number
of providers, areas and years); they are joined with a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.operators.nearest import distance_weights, nearest
from panelkit.session import sized_broadcast


def latest_lookup_year(lookup: DataFrame) -> DataFrame:
    """Rows of the area lookup with its greatest ``lookup_year``."""
    latest = lookup.agg(F.max("lookup_year").alias("lookup_year"))
    return lookup.join(F.broadcast(latest), "lookup_year", "left_semi")


def middle_area_bodies(lookup: DataFrame) -> DataFrame:
    """(msoa_code, icb_code, n_bodies) from the latest lookup year."""
    pairs = latest_lookup_year(lookup).select("msoa_code", "icb_code").distinct()
    return pairs.withColumn("n_bodies", F.count(F.lit(1)).over(Window.partitionBy("msoa_code")))


def catchment_proportions(shares: DataFrame, lookup: DataFrame, end_year: int = 2020) -> DataFrame:
    """Share of each provider's catchment patients in each regional body, per year.

    A middle area spanning m bodies gives each ``patients / m``; middle areas
    absent from the lookup are dropped before the provider totals.  Every
    provider gets rows for each year from its first catchment year to
    ``end_year``; a year without its own rows copies the proportions of its
    latest earlier year (``source_year``).  Columns: year, provider_code,
    icb_code, source_year, proportion.
    """
    bodies = sized_broadcast(middle_area_bodies(lookup))
    per_body = (shares.join(bodies, "msoa_code")
                .groupBy("catchment_year", "provider_code", "icb_code")
                .agg(F.sum(F.col("patients") / F.col("n_bodies")).alias("patients")))
    total = F.sum("patients").over(Window.partitionBy("catchment_year", "provider_code"))
    props = per_body.withColumn("proportion", ratio("patients", total))
    own_years = props.select("provider_code", F.col("catchment_year").alias("year")).distinct()
    first = own_years.groupBy("provider_code").agg(F.min("year").alias("first_year"))
    span = (first.filter(F.col("first_year") <= end_year)
            .select("provider_code", F.explode(F.sequence("first_year", F.lit(end_year))).alias("year")))
    filled = (span.join(own_years.withColumn("own", F.col("year")), ["provider_code", "year"], "left")
              .withColumn("source_year", F.last("own", ignorenulls=True).over(
                  Window.partitionBy("provider_code").orderBy("year")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .select("provider_code", "year", "source_year"))
    return (filled.join(props.select("provider_code", F.col("catchment_year").alias("source_year"),
                                     "icb_code", "proportion"), ["provider_code", "source_year"])
            .select("year", "provider_code", "icb_code", "source_year", "proportion"))


def nearest_known_providers(points: DataFrame, shares: DataFrame, n: int = 2) -> DataFrame:
    """For each provider without catchment data, its ``n`` nearest providers with data.

    Known = provider codes of the catchment table; missing = located codes
    starting with 'R' that are not known.  Distances are WGS84 geodesics;
    ties share an average rank.  Columns: org_code, known_code, distance_m,
    rank, weight (``1 - d / sum(d)`` over the kept partners).
    """
    known_codes = shares.select(F.col("provider_code").alias("org_code")).distinct()
    located = points.select("org_code", "latitude", "longitude")
    known = (located.join(known_codes, "org_code", "left_semi")
             .select(F.col("org_code").alias("known_code"), "latitude", "longitude"))
    missing = located.filter(F.col("org_code").startswith("R")).join(known_codes, "org_code", "left_anti")
    return distance_weights(nearest(missing, known, n=n))


def provider_proportions(shares: DataFrame, lookup: DataFrame, points: DataFrame, end_year: int,
                         n: int = 2, partners: DataFrame | None = None) -> DataFrame:
    """Catchment proportions of known providers plus imputed ones for unknown providers.

    An unknown provider takes, for each year, the weighted sum of its nearest
    known providers' proportions.  ``partners`` is the result of ``nearest_known_providers``, where
    that is known already.  Columns: year, provider_code, icb_code, proportion.
    """
    props = catchment_proportions(shares, lookup, end_year).select("year", "provider_code", "icb_code",
                                                                   "proportion")
    partners = nearest_known_providers(points, shares, n) if partners is None else partners
    partners = partners.select("org_code", "known_code", "weight")
    imputed = (partners.join(props.withColumnRenamed("provider_code", "known_code"), "known_code")
               .groupBy("year", F.col("org_code").alias("provider_code"), "icb_code")
               .agg(F.sum(F.col("weight") * F.col("proportion")).alias("proportion")))
    return props.unionByName(imputed)


def apply_catchment(rows: DataFrame, proportions: DataFrame, k: float = 1.0) -> DataFrame:
    """Move provider rows to regional bodies: ``sum(x * proportion)`` per period and body.

    Rows of providers without proportions in their year form one group with a
    null org, whose counts are 0.  ``value = numerator / denominator * k``.
    """
    props = sized_broadcast(proportions.withColumnRenamed("provider_code", "org"))
    joined = rows.join(props, ["year", "org"], "left")
    return (joined.groupBy("metric", "year", "quarter", "month", "frequency", F.col("icb_code").alias("org"))
            .agg(F.coalesce(F.sum(F.col("numerator") * F.col("proportion")), F.lit(0.0)).alias("numerator"),
                 F.coalesce(F.sum(F.col("denominator") * F.col("proportion")), F.lit(0.0)).alias("denominator"))
            .withColumn("value", ratio("numerator", "denominator", k)))


def normalise_sex(col: str = "sex"):
    """Sex label trimmed and case-folded."""
    return F.lower(F.trim(F.col(col)))


def age_band(age_col: str = "age"):
    """Ten-year band label '0-9' ... '80-89', '90+' of a single-year age ('90+' counts as 90)."""
    age = F.when(F.col(age_col) == "90+", F.lit(90)).otherwise(F.col(age_col).try_cast("int"))
    lo = (F.floor(age / 10) * 10).cast("int")
    return F.when(age >= 90, F.lit("90+")).otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))


def small_area_populations(pops: DataFrame) -> DataFrame:
    """Small-area (E01) rows with null populations counted as 0 and sex normalised."""
    return (pops.filter(F.col("area_code").startswith("E01"))
            .withColumn("sex", normalise_sex())
            .withColumn("population", F.coalesce("population", F.lit(0)).cast("long")))


def band_populations(pops: DataFrame, lookup: DataFrame) -> DataFrame:
    """Population per (year, icb_code, band) and its share of the body's yearly total."""
    areas = sized_broadcast(lookup.select(F.col("lookup_year").alias("year"), F.col("lsoa11_code").alias("area_code"),
                                          "icb_code").distinct())
    banded = (small_area_populations(pops).withColumn("band", age_band())
              .join(areas, ["year", "area_code"])
              .groupBy("year", "icb_code", "band").agg(F.sum("population").alias("population")))
    total = F.sum("population").over(Window.partitionBy("year", "icb_code"))
    return banded.withColumn("share", ratio("population", total)).select("year", "icb_code", "band", "population",
                                                                        "share")


def body_populations(pops: DataFrame, lookup: DataFrame) -> DataFrame:
    """Total population per (year, icb_code) over small areas in the year's lookup."""
    areas = sized_broadcast(lookup.select(F.col("lookup_year").alias("year"), F.col("lsoa11_code").alias("area_code"),
                                          "icb_code").distinct())
    return (small_area_populations(pops).join(areas, ["year", "area_code"])
            .groupBy("year", "icb_code").agg(F.sum("population").alias("population")))


def population_yoy_ratio(pops: DataFrame, lookup: DataFrame) -> DataFrame:
    """Year-on-year ratio of each body's total population (previous row by year)."""
    totals = body_populations(pops, lookup)
    prev = F.lag("population").over(Window.partitionBy("icb_code").orderBy("year"))
    return totals.select("icb_code", "year", "population", ratio("population", prev).alias("ratio"))


def new_boundary_populations(pops: DataFrame, lookup: DataFrame) -> DataFrame:
    """Population on new small-area codes, each old code split equally among its new codes."""
    mapping = latest_lookup_year(lookup).select("lsoa11_code", "lsoa21_code").distinct()
    mapping = sized_broadcast(mapping.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("lsoa11_code")))
                              .withColumnRenamed("lsoa11_code", "area_code"))
    return (pops.withColumn("population", F.coalesce("population", F.lit(0)).cast("double"))
            .join(mapping, "area_code")
            .groupBy("year", "lsoa21_code", "age")
            .agg(F.sum(F.col("population") / F.col("k")).alias("population")))


def deprivation_quintiles(lookup: DataFrame) -> DataFrame:
    """National deprivation quintile of each small area per lookup year (1 = most deprived).

    Areas are sorted by score ascending (ties by code) and cut into five
    buckets of equal count, larger buckets first; quintile = 6 - bucket.  The
    window holds one year's small areas, a set bounded by the geography.
    """
    scored = (lookup.filter(F.col("imd_score").isNotNull())
              .groupBy(F.col("lookup_year").alias("year"), "lsoa11_code")
              .agg(F.min("imd_score").alias("imd_score")))
    bucket = F.ntile(5).over(Window.partitionBy("year").orderBy("imd_score", "lsoa11_code"))
    return scored.withColumn("quintile", (F.lit(6) - bucket).cast("int")).select("year", "lsoa11_code", "quintile")


def deprivation_quintile_shares(pops: DataFrame, lookup: DataFrame) -> DataFrame:
    """Share of each body's population living in each national deprivation quintile, per year."""
    quint = deprivation_quintiles(lookup)
    areas = (lookup.select(F.col("lookup_year").alias("year"), "lsoa11_code", "icb_code").distinct()
             .join(quint, ["year", "lsoa11_code"]))
    area_pop = (small_area_populations(pops)
                .groupBy("year", F.col("area_code").alias("lsoa11_code"))
                .agg(F.sum("population").alias("population")))
    per = (area_pop.join(sized_broadcast(areas), ["year", "lsoa11_code"])
           .groupBy("year", "icb_code", "quintile").agg(F.sum("population").alias("population")))
    total = F.sum("population").over(Window.partitionBy("year", "icb_code"))
    return per.withColumn("share", ratio("population", total)).select("year", "icb_code", "quintile", "population",
                                                                     "share")


def split_district_populations(pops: DataFrame, lookup: DataFrame, base_year: int) -> DataFrame:
    """District populations of later years spread over small areas as their people were in ``base_year``.

    A small area gets its share of its district's people in the same age
    band; where the band had nobody, all small areas get equal shares.  Per
    year, district and band the result adds up to the district's population.
    Columns: year, district_code, icb_code, lsoa11_code, band, population.
    """
    bands = (pops.withColumn("band", age_band()).groupBy("area_code", "year", "band")
             .agg(F.sum(F.coalesce("population", F.lit(0))).cast("double").alias("population")))
    areas = (lookup.filter(F.col("lookup_year") == base_year).groupBy("lsoa11_code")
             .agg(F.min("district_code").alias("district_code"), F.min("icb_code").alias("icb_code")))
    base = (bands.filter((F.col("year") == base_year) & F.col("area_code").startswith("E01"))
            .select(F.col("area_code").alias("lsoa11_code"), "band", F.col("population").alias("_base")))
    districts = (bands.filter((F.col("year") > base_year) & F.col("area_code").rlike("^E0[67]"))
                 .withColumnRenamed("area_code", "district_code"))
    peers = Window.partitionBy("year", "district_code", "band")
    held = F.coalesce("_base", F.lit(0.0))
    share = F.coalesce(ratio(held, F.sum(held).over(peers)), F.lit(1.0) / F.count(F.lit(1)).over(peers))
    return (districts.join(areas, "district_code").join(base, ["lsoa11_code", "band"], "left")
            .select("year", "district_code", "icb_code", "lsoa11_code", "band", (F.col("population") * share).alias("population")))


def regional_band_shares(areas: DataFrame) -> DataFrame:
    """Population per (year, icb_code, band) and its share of the body's total that year."""
    total = F.sum("population").over(Window.partitionBy("year", "icb_code"))
    return (areas.groupBy("year", "icb_code", "band").agg(F.sum("population").alias("population"))
            .withColumn("share", ratio("population", total)))
