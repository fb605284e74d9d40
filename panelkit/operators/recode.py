"""Recoding of metric rows between code systems and band layouts.

Statistical areas change vintage over time: before 2017 metric rows are keyed
by old group codes (``E38``), from 2017 to 2021 by older combined-area codes
(``E54``), and from 2022 by newer ``E54`` codes that match regional bodies one
to one.  Rows on the older codes are split over regional bodies by the share of
each code's small-area population living in each body; newer codes go through a
one-to-one map.  The weight table is bounded by codes x bodies x years and is
joined with a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.operators.geography import small_area_populations
from panelkit.session import sized_broadcast

PERIOD_COLUMNS = ["metric", "year", "quarter", "month", "frequency"]

# First year whose statistical codes map one to one to regional bodies.
ONE_TO_ONE_FROM = 2022


def metric_scales(rows: DataFrame) -> DataFrame:
    """Scale ``k`` of each metric, where ``value = numerator / denominator * k``.

    ``k`` is the power of ten nearest to the mean of ``value / (numerator /
    denominator)`` over the metric's complete rows; metrics without a complete
    row get no entry.  One row per metric.
    """
    r = F.col("value") / (F.col("numerator") / F.col("denominator"))
    ok = ((F.col("numerator") != 0) & (F.col("denominator") != 0) & (F.col("value") != 0)
          & F.col("value").isNotNull())
    return (rows.filter(ok).groupBy("metric")
            .agg(F.avg(F.log10(F.abs(r))).alias("_lg"))
            .select("metric", F.pow(F.lit(10.0), F.round("_lg")).alias("k")))


def statistical_code_weights(pops: DataFrame, lookup: DataFrame) -> DataFrame:
    """Population of each (year, statistical code, regional body).

    Codes are the old group codes (``ccg_code``) and older combined-area codes
    (``stp_code``) of the small-area lookup of each year; a small area that
    the lookup lists under several code tuples counts once, split equally.
    Columns: weight_year, code, icb_code, population.
    """
    tuples = (lookup.select(F.col("lookup_year").alias("year"), F.col("lsoa11_code").alias("area_code"),
                            "ccg_code", "stp_code", "icb_code").distinct())
    tuples = tuples.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("year", "area_code")))
    area_pop = (small_area_populations(pops).groupBy("year", "area_code")
                .agg(F.sum("population").cast("double").alias("population")))
    per_area = area_pop.join(sized_broadcast(tuples), ["year", "area_code"])
    codes = F.explode(F.array_compact(F.array("ccg_code", "stp_code"))).alias("code")
    return (per_area.select("year", "icb_code", codes, (F.col("population") / F.col("_n")).alias("population"))
            .groupBy(F.col("year").alias("weight_year"), "code", "icb_code")
            .agg(F.sum("population").alias("population")))


def _weight_year(year: Column, weights: DataFrame) -> tuple[Column, int, int]:
    bounds = weights.agg(F.min("weight_year"), F.max("weight_year")).first()
    lo, hi = (int(bounds[0]), int(bounds[1])) if bounds[0] is not None else (0, 0)
    return F.greatest(F.least(year, F.lit(hi)), F.lit(lo)), lo, hi


def recode_statistical_rows(rows: DataFrame, weights: DataFrame, one_to_one: DataFrame | None = None,
                            one_to_one_from: int = ONE_TO_ONE_FROM) -> DataFrame:
    """Metric rows on statistical codes moved to regional bodies.

    * rows of regional bodies (``Q``) pass through;
    * rows on ``E`` codes from ``one_to_one_from`` take the body of
      ``one_to_one`` (columns code, icb_code); without a match the code stays;
    * earlier ``E`` rows are split over bodies by population share of the
      weight year (the row's year, held within the years of ``weights``, so
      years before the first population year use the first); numerator and
      denominator are multiplied by the share and summed per body and period;
      the value is ``numerator / denominator * k`` with the metric's own scale
      ``k`` (see ``metric_scales``), or the share-weighted mean of the values
      for metrics that publish values only;
    * earlier ``E`` codes without weights keep their code;
    * rows on other codes (providers, other nations) are left out.

    Output columns: metric, year, quarter, month, frequency, org, numerator,
    denominator, value.
    """
    cols = PERIOD_COLUMNS + ["org", "numerator", "denominator", "value"]
    rows = rows.select(*cols)
    regional = rows.filter(F.col("org").startswith("Q"))
    stat = rows.filter(F.col("org").startswith("E"))

    later = stat.filter(F.col("year") >= one_to_one_from)
    if one_to_one is not None:
        m = one_to_one.groupBy(F.col("code").alias("org")).agg(F.min("icb_code").alias("_to"))
        later = (later.join(m, "org", "left").withColumn("org", F.coalesce("_to", "org")).select(*cols))

    earlier = stat.filter(F.col("year") < one_to_one_from)
    wy, _, _ = _weight_year(F.col("year"), weights)
    w = weights.select("weight_year", F.col("code").alias("org"), "icb_code", "population")
    w = w.withColumn("share", ratio("population", F.sum("population").over(Window.partitionBy("weight_year", "org"))))
    w = sized_broadcast(w.select("weight_year", "org", "icb_code", "share"))
    tagged = earlier.withColumn("weight_year", wy)
    unmatched = tagged.join(w, ["weight_year", "org"], "left_anti").select(*cols)
    split = (tagged.join(w, ["weight_year", "org"])
             .groupBy(*PERIOD_COLUMNS, F.col("icb_code").alias("org"))
             .agg(F.sum(F.col("numerator") * F.col("share")).alias("numerator"),
                  F.sum(F.col("denominator") * F.col("share")).alias("denominator"),
                  F.sum(F.col("value") * F.col("share")).alias("_vs"),
                  F.sum(F.when(F.col("value").isNotNull(), F.col("share"))).alias("_s"))
             # a body without people has no share to average over
             .withColumn("_wv", ratio("_vs", "_s")))
    scales = sized_broadcast(metric_scales(rows))
    split = (split.join(scales, "metric", "left")
             .withColumn("value", F.coalesce(ratio("numerator", "denominator") * F.col("k"), F.col("_wv")))
             .select(*cols))
    return regional.unionByName(later).unionByName(unmatched).unionByName(split)


# The age band in a metric's name: a range of years or an open end, after the words "age band".
AGE_BAND_PATTERN = r"(age band\D*)(\d+)(-\d+|\+)"


def broad_age_band(metric: Column) -> Column:
    """Metric name with its age band widened to 0-29, 30-59 or 60+, by the youngest age in it."""
    youngest = F.regexp_extract(metric, AGE_BAND_PATTERN, 2).try_cast("int")
    band = F.when(youngest < 30, "0-29").when(youngest < 60, "30-59").otherwise("60+")
    # only the band itself changes; other numbers in the name stay
    head = F.regexp_extract(metric, r"^(.*?age band\D*)\d+(-\d+|\+)", 1)
    tail = F.regexp_extract(metric, r"age band\D*\d+(?:-\d+|\+)(.*)$", 1)
    return F.when(youngest.isNull(), metric).otherwise(F.concat(head, band, tail))


def coarsen_age_bands(rows: DataFrame) -> DataFrame:
    """Add up age-banded metrics into three broad bands; other metrics pass through.

    The people counted differ between bands and add up; the population behind
    them is the same one and is averaged.  Values are percentages.
    """
    banded = F.coalesce(F.col("metric").contains("age band"), F.lit(False))
    keys = [*PERIOD_COLUMNS, "org"]
    tidy = rows.select(*keys, "numerator", "denominator", "value")
    broad = (tidy.filter(banded).withColumn("metric", broad_age_band(F.col("metric"))).groupBy(*keys)
             .agg(F.sum("numerator").alias("numerator"), F.mean("denominator").alias("denominator")))
    return tidy.filter(~banded).unionByName(broad.withColumn("value", ratio("numerator", "denominator", 100.0)))


def retain_history(previous: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows plus the previous rows whose key no longer appears in the current source.

    Keys compare null-safely, so a key with a null part is still matched.
    """
    right = current.select(*[F.col(k).alias(f"_cur_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_cur_{k}"))
        cond = c if cond is None else cond & c
    kept = previous.join(right, cond, "left_anti")
    return current.unionByName(kept.select(*current.columns))
