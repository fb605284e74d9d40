"""Modelling panel and feature jobs.

The panel is the annual, region-level slice of the metric table restricted to
configured metrics: one row per (org, year, metric).  It is small by
construction (regions x years x metrics), so the per-org windows below hold
a handful of rows each; every job still reads the whole metric table and
aggregates it on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import ratio
from panelkit.operators.knn import knn_impute_long
from panelkit.operators.ranking import ranked
from panelkit.plans.common import DEFAULT_PANEL_TARGET_SQL, configured_metrics, default_panel_target
from panelkit.session import checkpoint_table
from panelkit.sources import org_records as orgrec
from panelkit.sources.tables import read_table


class UnknownMetricError(RuntimeError):
    """The metric table names metrics that the configuration does not know."""


def unknown_metrics(metrics: DataFrame, config: DataFrame) -> DataFrame:
    """Distinct metric names of the metric table missing from the configuration."""
    return metrics.select("metric").distinct().join(config.select("metric"), "metric", "left_anti")


def panel_long(metrics: DataFrame, config: DataFrame, orgs: DataFrame, target: str,
               check_unknown: bool = True) -> DataFrame:
    """Annual regional panel of configured metrics, in long form.

    Columns org, year, nhs_region, metric, value, pandemic.  Years are kept
    where the target has a non-null value; a repeated key takes the mean.
    With ``check_unknown`` a metric absent from the configuration stops the run.
    """
    if check_unknown:
        missing = [r.metric for r in unknown_metrics(metrics, config).limit(20).collect()]
        if missing:
            raise UnknownMetricError(f"metrics missing from the configuration: {missing}")
    return target_panel(regional_values(metrics, config), orgs, target)


def regional_values(metrics: DataFrame, config: DataFrame) -> DataFrame:
    """Annual values (see ``annual_values``) of the configured metrics of regional bodies."""
    keep = configured_metrics(config).select("metric")
    return annual_values(metrics.dropDuplicates().filter(F.col("org").startswith("Q")).join(keep, "metric", "left_semi"))


def target_panel(values: DataFrame, orgs: DataFrame, target: str) -> DataFrame:
    """Annual values in the years in which the target has one, with each body's higher region."""
    years = values.filter((F.col("metric") == target) & F.col("value").isNotNull()).select("year").distinct()
    return (values.join(F.broadcast(years), "year", "left_semi").join(orgrec.higher_region(orgs), "org", "left")
            .select("org", "year", "nhs_region", "metric", "value", (F.col("year") >= 2020).alias("pandemic")))


def annual_values(rows: DataFrame) -> DataFrame:
    """One value per metric, org and calendar year.

    Published annual rows count as they are.  A metric without any is averaged
    from its monthly rows, or else its quarterly ones, weighted by denominator,
    for the years that some org has complete; quarter 4 counts to the next year.
    ``successes`` and ``trials`` sum the numerators and denominators of the same
    rows, where both are given.
    """
    finest = F.when(F.col("frequency") == "annual", 0).when(F.col("frequency") == "monthly", 1).when(F.col("frequency") == "quarterly", 2)
    rows = rows.withColumn("_f", finest)
    used = rows.groupBy("metric").agg(F.min("_f").alias("_f"))
    weight = F.when(F.col("value").isNotNull(), F.when(F.col("_f") == 0, 0.0).otherwise(F.coalesce("denominator", F.lit(0.0))))
    year = F.col("year") + F.when((F.col("_f") == 2) & (F.col("quarter") == 4), 1).otherwise(0)
    both = F.col("numerator").isNotNull() & F.col("denominator").isNotNull()
    per_org = (rows.join(used, ["metric", "_f"]).withColumn("year", year.cast("int")).withColumn("_w", weight)
               .groupBy("metric", "_f", "org", "year")
               .agg(F.count_distinct(F.when(F.col("_f") == 1, F.col("month")).otherwise(F.col("quarter"))).alias("_n"),
                    F.sum(F.col("value") * F.col("_w")).alias("_vw"), F.sum("_w").alias("_w"), F.avg("value").alias("_v"),
                    F.sum(F.when(both, F.col("numerator"))).alias("successes"), F.sum(F.when(both, F.col("denominator"))).alias("trials")))
    needed = F.when(F.col("_f") == 1, 12).when(F.col("_f") == 2, 4).otherwise(0)
    complete = F.max(F.col("_n") >= needed).over(Window.partitionBy("metric", "year"))
    return (per_org.withColumn("_complete", complete).filter("_complete")
            .select("metric", "org", "year", F.coalesce(ratio("_vw", "_w"), F.col("_v")).alias("value"), "successes", "trials"))


def _inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "metric_values"), read_table(spark, tables_dir, "metric_config"),
            read_table(spark, tables_dir, "org_records"))


def load_panel(spark: SparkSession, tables_dir: str, target: str | None = None) -> tuple[DataFrame, str | None]:
    """(panel, target) for a table folder; the target defaults to ``default_panel_target``.

    The panel is written once, since its users read it several times; it holds a row per metric, body and year. Metrics
    that the configuration does not know are left out.
    """
    target = target or default_panel_target(spark, tables_dir)
    metrics, config, orgs = _inputs(spark, tables_dir)
    panel = panel_long(metrics if target else metrics.limit(0), config, orgs, target or "", check_unknown=False)
    return checkpoint_table(panel, spark, "panel"), target


def modelling_panel_long(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Annual region-level panel of configured metrics for one target, long form.

    Raises ``UnknownMetricError`` if a metric is missing from the
    configuration; ``load_panel`` leaves such metrics out.
    """
    target = target or default_panel_target(spark, tables_dir)
    metrics, config, orgs = _inputs(spark, tables_dir)
    return panel_long(metrics, config, orgs, target or "")


def panel_wide(panel: DataFrame, metric_names: list[str]) -> DataFrame:
    """One row per (org, year) with one column per metric (pivot over a known list)."""
    return (panel.groupBy("org", "year", "nhs_region", "pandemic")
            .pivot("metric", metric_names).agg(F.first("value")))


def modelling_panel_wide(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Annual regional panel pivoted to one column per configured metric.

    The pivot values come from the configuration table (a bounded list), so
    Spark plans a single aggregation without a distinct pass over the data.
    """
    panel, _ = load_panel(spark, tables_dir, target)
    names = sorted(r.metric for r in configured_metrics(read_table(spark, tables_dir, "metric_config"))
                   .select("metric").collect())
    return panel_wide(panel, names)


def target_rows(metrics: DataFrame, target: str) -> DataFrame:
    """Annual regional rows of the target, exact repeats once."""
    return (metrics.dropDuplicates()
            .filter((F.col("frequency") == "annual") & F.col("org").startswith("Q") & (F.col("metric") == target)))


def case_weights_for(metrics: DataFrame, target: str) -> DataFrame:
    """Case weight per target row: numerator + remainder rounded half to even."""
    rows = target_rows(metrics, target)
    remainder = F.col("denominator") - F.col("numerator")
    return rows.select("org", "year", "numerator", remainder.alias("remainder"),
                       F.bround(F.col("numerator") + remainder, 0).cast("long").alias("weight"))


def case_weights(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rounded count of trials behind each target proportion (numerator plus remainder)."""
    target = target or default_panel_target(spark, tables_dir)
    return case_weights_for(read_table(spark, tables_dir, "metric_values"), target or "")


def year_splits(pairs: DataFrame) -> DataFrame:
    """Label (org, year) pairs by year: last year test, the one before validation, earlier train.

    Years are ranked on the small table of distinct years, then joined back.
    """
    years = pairs.select("year").distinct()
    ranked = years.withColumn("_r", F.dense_rank().over(Window.orderBy(F.desc("year"))))
    split = F.when(F.col("_r") == 1, "test").when(F.col("_r") == 2, "validation").otherwise("train")
    labelled = pairs.join(F.broadcast(ranked.select("year", split.alias("split"))), "year")
    counts = labelled.groupBy("split").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    shares = counts.select("split", (F.col("_n") / total).alias("proportion"))
    return labelled.join(F.broadcast(shares), "split").select("org", "year", "split", "proportion")


def target_pairs(panel: DataFrame, target: str) -> DataFrame:
    """(org, year, nhs_region, value) where the target has a non-null value."""
    return (panel.filter((F.col("metric") == target) & F.col("value").isNotNull())
            .select("org", "year", "nhs_region", "value"))


def year_split_labels(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Train / validation / test label of each (org, year) with a target value, and split shares."""
    panel, target = load_panel(spark, tables_dir, target)
    return year_splits(target_pairs(panel, target or "").select("org", "year"))


def uniform_hash(cols: list[str], seed: int):
    """Deterministic uniform number in [0, 1) from column values and a seed."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def random_split(spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = 42) -> DataFrame:
    """Seeded 60/20/20 train/validation/test assignment of target rows, independent of partitioning."""
    panel, target = load_panel(spark, tables_dir, target)
    u = uniform_hash(["org", "year"], seed)
    return (target_pairs(panel, target or "")
            .select("org", "year", F.when(u < 0.6, "train").when(u < 0.8, "validation").otherwise("test")
                    .alias("split")))


def region_fold_ids(train: DataFrame) -> DataFrame:
    """Fold = dense rank of nhs_region - 1; rows without a region take the next fold number."""
    regions = train.select("nhs_region").distinct().filter(F.col("nhs_region").isNotNull())
    ranked = regions.withColumn("_f", F.dense_rank().over(Window.orderBy("nhs_region")) - 1)
    # the higher regions are a handful of codes: their count is a scalar
    n_regions = regions.count()
    return (train.join(F.broadcast(ranked), "nhs_region", "left")
            .select("org", "year", "nhs_region", F.coalesce("_f", F.lit(n_regions)).cast("int").alias("fold")))


def train_rows(panel: DataFrame, target: str) -> DataFrame:
    pairs = target_pairs(panel, target)
    labels = year_splits(pairs.select("org", "year"))
    return pairs.join(labels.filter(F.col("split") == "train").select("org", "year"), ["org", "year"])


def region_folds(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Leave-one-region-out fold number of each training row."""
    panel, target = load_panel(spark, tables_dir, target)
    return region_fold_ids(train_rows(panel, target or ""))


def knn_impute(spark: SparkSession, tables_dir: str, target: str | None = None, k: int = 5) -> DataFrame:
    """Predictors of every panel row with missing values filled from the ``k`` nearest training rows.

    Donors are learned per leave-one-region-out fold: fold ``f`` imputes with
    the training rows of the other regions.  Long form: fold, org, year,
    metric, value, imputed.
    """
    panel, target = load_panel(spark, tables_dir, target)
    target = target or ""
    names = sorted(r.metric for r in panel.select("metric").distinct().collect() if r.metric != target)
    wide = panel_wide(panel.filter(F.col("metric") != target), names).select("org", "year", *names)
    pairs = target_pairs(panel, target).select("org", "year")
    rows = wide.join(pairs, ["org", "year"], "right").select("org", "year", *names)
    folds = region_fold_ids(train_rows(panel, target)).select("org", "year", "fold")
    donors = rows.join(folds, ["org", "year"])
    return knn_impute_long(rows, donors, names, k)


def stratified_folds(spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = 42) -> DataFrame:
    """Four folds stratified by target quartile; fold sizes within a stratum differ by at most one.

    The training panel (regions x years) is small; the quartile window spans it
    once and the fold window one stratum.
    """
    panel, target = load_panel(spark, tables_dir, target)
    train = train_rows(panel, target or "")
    strata = train.withColumn("stratum", F.ntile(4).over(Window.orderBy("value", "org", "year")).cast("int"))
    order = Window.partitionBy("stratum").orderBy(F.xxhash64("org", "year", F.lit(seed)), "org", "year")
    return strata.select("org", "year", "stratum",
                         F.pmod(F.row_number().over(order) - 1, F.lit(4)).cast("int").alias("fold"))


def variable_screen_for(panel: DataFrame, target: str, max_null: float = 0.4, max_zero: float = 0.95,
                        max_split_null: float = 0.95) -> DataFrame:
    """Drop / impute / keep decision per predictor from null and zero shares by split."""
    pairs = panel.select("org", "year").distinct()
    labels = year_splits(pairs).select("org", "year", "split")
    per_split = labels.groupBy("split").agg(F.count(F.lit(1)).alias("n_pairs"))
    rows = (panel.filter(F.col("metric") != target).join(labels, ["org", "year"])
            .groupBy("metric", "split")
            .agg(F.count("value").alias("n_value"), F.count(F.when(F.col("value") == 0, 1)).alias("n_zero")))
    metrics = panel.filter(F.col("metric") != target).select("metric").distinct()
    splits = F.array(F.lit("train"), F.lit("validation"), F.lit("test"))
    full = (metrics.withColumn("split", F.explode(splits))
            .join(F.broadcast(per_split), "split")
            .join(rows, ["metric", "split"], "left")
            .fillna(0, ["n_value", "n_zero"])
            .withColumn("n_null", F.col("n_pairs") - F.col("n_value")))
    tv = F.col("split").isin("train", "validation")
    agg = full.groupBy("metric").agg(
        (F.sum(F.when(tv, F.col("n_null"))) / F.sum(F.when(tv, F.col("n_pairs")))).alias("null_share"),
        (F.sum(F.when(tv, F.col("n_zero"))) / F.sum(F.when(tv, F.col("n_pairs")))).alias("zero_share"),
        F.max(F.col("n_null") / F.col("n_pairs")).alias("_max_split_null"),
        F.max(F.col("n_null")).alias("_any_null"))
    drop = ((F.col("null_share") > max_null) | (F.col("zero_share") > max_zero)
            | (F.col("_max_split_null") > max_split_null))
    return agg.select("metric", "null_share", "zero_share",
                      F.when(drop, "drop").when(F.col("_any_null") > 0, "impute").otherwise("keep").alias("decision"))


def variable_screen(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Predictors to drop for too many nulls or zeros, to impute, or to keep."""
    panel, target = load_panel(spark, tables_dir, target)
    return variable_screen_for(panel, target or "")


def lags_of(panel: DataFrame, k: int) -> DataFrame:
    """Value of the row 1..k positions earlier per (org, metric) ordered by year (row-based)."""
    w = Window.partitionBy("org", "metric").orderBy("year")
    lagged = panel.select("org", "year", "metric",
                          F.array(*[F.struct(F.lit(j).alias("lag"), F.lag("value", j).over(w).alias("value"))
                                    for j in range(1, k + 1)]).alias("_l"))
    return lagged.select("org", "year", "metric", F.explode("_l").alias("_x")).select(
        "org", "year", "metric", "_x.lag", "_x.value")


def lag_features(spark: SparkSession, tables_dir: str, k: int = 2, target: str | None = None) -> DataFrame:
    """Previous-row values of every panel metric per org, 1..k rows back."""
    if not 1 <= k <= 3:
        raise ValueError("k must be between 1 and 3")
    panel, _ = load_panel(spark, tables_dir, target)
    return lags_of(panel, k)


def differences_of(panel: DataFrame) -> DataFrame:
    """This row's value minus the previous row's per (org, metric); first rows dropped."""
    w = Window.partitionBy("org", "metric").orderBy("year")
    return (panel.select("org", "year", "metric", "value", F.lag("value").over(w).alias("_prev"),
                         F.row_number().over(w).alias("_n"))
            .filter(F.col("_n") > 1)
            .select("org", "year", "metric", (F.col("value") - F.col("_prev")).alias("diff")))


def difference_features(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """First difference of every panel metric per org (row-based)."""
    panel, _ = load_panel(spark, tables_dir, target)
    return differences_of(panel)


def weighted_scaling(panel: DataFrame, weights: DataFrame, labels: DataFrame, target: str) -> DataFrame:
    """Centre and scale predictors by case-weighted mean and sd over training rows.

    ``weights`` has (org, year, weight); ``labels`` has (org, year, split).
    Columns: org, year, metric, mean, sd, scaled.
    """
    w = weights.groupBy("org", "year").agg(F.max("weight").cast("double").alias("w"))
    predictors = panel.filter(F.col("metric") != target)
    train = (predictors.join(labels.filter(F.col("split") == "train").select("org", "year"), ["org", "year"])
             .join(w, ["org", "year"])
             .filter(F.col("value").isNotNull() & F.col("w").isNotNull()))
    stats = (train.groupBy("metric")
             .agg(F.sum("w").alias("_sw"), F.sum(F.col("w") * F.col("value")).alias("_swx"))
             .withColumn("mean", ratio("_swx", "_sw")))
    spread = (train.join(stats.select("metric", "mean", "_sw"), "metric")
              .groupBy("metric", "mean", "_sw")
              .agg(F.sum(F.col("w") * (F.col("value") - F.col("mean")) ** 2).alias("_ss")))
    sd = F.when(F.col("_sw") > 1, F.sqrt(F.col("_ss") / (F.col("_sw") - 1)))
    params = spread.select("metric", "mean", sd.alias("sd"))
    return (predictors.join(params, "metric", "left")
            .select("org", "year", "metric", "mean", "sd",
                    F.when(F.col("sd") != 0, (F.col("value") - F.col("mean")) / F.col("sd")).alias("scaled")))


def weighted_standardize(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Predictors centred and scaled with case-weighted statistics of the training rows."""
    panel, target = load_panel(spark, tables_dir, target)
    target = target or ""
    weights = case_weights_for(read_table(spark, tables_dir, "metric_values"), target)
    labels = year_splits(target_pairs(panel, target).select("org", "year"))
    return weighted_scaling(panel, weights, labels, target)


def grid_for(metrics: DataFrame, target: str, predict_year: int | None, target_type: str) -> DataFrame:
    """Training lengths, predictor lags and target lags that fit the target's annual rows."""
    return grid_over(target_rows(metrics, target).filter(F.col("value").isNotNull()), predict_year, target_type)


def grid_over(rows: DataFrame, predict_year: int | None, target_type: str) -> DataFrame:
    """Training lengths, predictor lags and target lags that fit the years of ``rows``."""
    if target_type not in ("proportion", "difference from previous"):
        raise ValueError("target_type must be 'proportion' or 'difference from previous'")
    hi = F.max("year") if predict_year is None else F.least(F.max("year"), F.lit(predict_year))
    bounds = rows.agg(F.min("year").alias("lo"), hi.alias("hi"))
    span = F.col("hi") - F.col("lo") - (1 if target_type == "difference from previous" else 0)
    spans = bounds.select(span.alias("span")).filter(F.col("span").isNotNull())
    max_years = F.least(F.col("span"), F.lit(6))
    grid = (spans.filter(max_years >= 2)
            .select("span", F.explode(F.sequence(F.lit(2), max_years)).alias("training_years"))
            .select("span", "training_years", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("lagged_years"))
            .select("span", "training_years", "lagged_years",
                    F.explode(F.sequence(F.lit(0), F.lit(1))).alias("lag_target")))
    return (grid.filter((F.col("training_years") + F.col("lagged_years") <= F.col("span"))
                        & (F.col("training_years") + F.col("lag_target") <= F.col("span")))
            .select(F.col("training_years").cast("int"), F.col("lagged_years").cast("int"),
                    F.col("lag_target").cast("int")))


def shuffled_rows(spark: SparkSession, rows: DataFrame, seed: int) -> DataFrame:
    """``org`` and ``year`` of ``rows`` in a random order that only the seed and the rows decide, the last year at the end.

    ``position`` runs from 1; the rows of the last year are ordered by body.
    """
    years = rows.agg(F.max("year").alias("last_year"))
    rows = rows.select("org", "year").crossJoin(F.broadcast(years)).withColumn("is_last_year", F.col("year") == F.col("last_year"))
    # two hashes of 64 bits, so that chance alone decides every place
    draw = [F.when(~F.col("is_last_year"), F.xxhash64(F.lit(f"{seed}/{i}"), "org", "year")) for i in range(2)]
    return ranked(spark, rows, [F.asc("is_last_year"), *[F.asc(d) for d in draw], F.asc("org"), F.asc("year")]).select("org", "year", "position", "is_last_year")


def training_order(spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = 42) -> DataFrame:
    """Reproducible random order of the rows that have a target value, the last year kept at the end."""
    panel, target = load_panel(spark, tables_dir, target)
    return shuffled_rows(spark, panel.filter((F.col("metric") == target) & F.col("value").isNotNull()), seed)


def experiment_grid(spark: SparkSession, tables_dir: str, target: str | None = None,
                    predict_year: int | None = None, target_type: str = "proportion") -> DataFrame:
    """Experiment grid for a target over the years its annual regional values cover."""
    target = target or default_panel_target(spark, tables_dir)
    return grid_for(read_table(spark, tables_dir, "metric_values"), target or "", predict_year, target_type)


_PANEL_CTE = f"""
tgt AS ({DEFAULT_PANEL_TARGET_SQL}),
regional AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
             FROM metric_values WHERE org LIKE 'Q%'
               AND metric IN (SELECT metric FROM metric_config WHERE lower(trim(status)) IN ('include', 'modelled'))),
used AS (SELECT metric, CASE WHEN bool_or(frequency = 'annual') THEN 'annual' WHEN bool_or(frequency = 'monthly') THEN 'monthly'
                             ELSE 'quarterly' END AS frequency FROM regional GROUP BY 1),
periods AS (SELECT metric, org, frequency, year + CASE WHEN frequency = 'quarterly' AND quarter = 4 THEN 1 ELSE 0 END AS year,
                   coalesce(month, quarter) AS period, value, coalesce(denominator, 0) AS w FROM regional JOIN used USING (metric, frequency)),
per_org AS (SELECT metric, org, frequency, year, count(DISTINCT period) AS n,
                   CASE WHEN frequency <> 'annual' AND sum(w) FILTER (WHERE value IS NOT NULL) <> 0
                        THEN sum(value * w) / sum(w) FILTER (WHERE value IS NOT NULL) ELSE avg(value) END AS value
            FROM periods GROUP BY metric, org, frequency, year),
rows AS (SELECT * FROM per_org QUALIFY max(n) OVER (PARTITION BY metric, year)
                                       >= CASE frequency WHEN 'annual' THEN 0 WHEN 'monthly' THEN 12 ELSE 4 END),
yrs AS (SELECT DISTINCT year FROM rows WHERE metric = (SELECT metric FROM tgt) AND value IS NOT NULL),
hr AS (SELECT org_code AS org, min(r.target) AS nhs_region
       FROM (SELECT org_code, unnest(rels) AS r FROM org_records)
       WHERE r.status = 'Active' AND r.target LIKE 'Y%' GROUP BY 1),
panel AS (SELECT k.org, k.year, hr.nhs_region, k.metric, k.value, k.year >= 2020 AS pandemic
          FROM (SELECT org, year, metric, value FROM rows WHERE year IN (SELECT year FROM yrs)) k LEFT JOIN hr USING (org)),
tpairs AS (SELECT org, year, nhs_region, value FROM panel WHERE metric = (SELECT metric FROM tgt) AND value IS NOT NULL),
yrank AS (SELECT year, dense_rank() OVER (ORDER BY year DESC) AS r FROM (SELECT DISTINCT year FROM tpairs)),
labels AS (SELECT t.org, t.year, CASE WHEN y.r = 1 THEN 'test' WHEN y.r = 2 THEN 'validation' ELSE 'train' END AS split
           FROM tpairs t JOIN yrank y USING (year))
"""

MODELLING_PANEL_LONG_SQL = f"""
WITH {_PANEL_CTE}
SELECT org, year, nhs_region, metric, value, pandemic FROM panel
"""

CASE_WEIGHTS_SQL = f"""
WITH {_PANEL_CTE}
SELECT org, year, numerator, denominator - numerator AS remainder,
       CAST(round_even(numerator + (denominator - numerator), 0) AS BIGINT) AS weight
FROM (SELECT DISTINCT * FROM metric_values)
WHERE frequency = 'annual' AND org LIKE 'Q%' AND metric = (SELECT metric FROM tgt)
"""

YEAR_SPLIT_LABELS_SQL = f"""
WITH {_PANEL_CTE}
SELECT org, year, split, count(*) OVER (PARTITION BY split) / count(*) OVER () AS proportion FROM labels
"""

REGION_FOLDS_SQL = f"""
WITH {_PANEL_CTE},
tr AS (SELECT t.* FROM tpairs t JOIN labels l USING (org, year) WHERE l.split = 'train'),
rg AS (SELECT nhs_region, dense_rank() OVER (ORDER BY nhs_region) - 1 AS f
       FROM (SELECT DISTINCT nhs_region FROM tr WHERE nhs_region IS NOT NULL))
SELECT tr.org, tr.year, tr.nhs_region,
       CAST(coalesce(rg.f, (SELECT count(*) FROM rg)) AS INTEGER) AS fold
FROM tr LEFT JOIN rg USING (nhs_region)
"""

VARIABLE_SCREEN_SQL = f"""
WITH {_PANEL_CTE},
pairs AS (SELECT DISTINCT org, year FROM panel),
pr AS (SELECT year, dense_rank() OVER (ORDER BY year DESC) AS r FROM (SELECT DISTINCT year FROM pairs)),
pl AS (SELECT p.org, p.year, CASE WHEN pr.r = 1 THEN 'test' WHEN pr.r = 2 THEN 'validation' ELSE 'train' END AS split
       FROM pairs p JOIN pr USING (year)),
ps AS (SELECT split, count(*) AS n_pairs FROM pl GROUP BY 1),
m AS (SELECT DISTINCT metric FROM panel WHERE metric <> (SELECT metric FROM tgt)),
s AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) v(split)),
c AS (SELECT p.metric, l.split, count(p.value) AS n_value, count(*) FILTER (WHERE p.value = 0) AS n_zero
      FROM panel p JOIN pl l USING (org, year) WHERE p.metric <> (SELECT metric FROM tgt) GROUP BY ALL),
f AS (SELECT m.metric, s.split, ps.n_pairs, coalesce(c.n_value, 0) AS n_value, coalesce(c.n_zero, 0) AS n_zero,
             ps.n_pairs - coalesce(c.n_value, 0) AS n_null
      FROM m JOIN s ON TRUE JOIN ps USING (split) LEFT JOIN c ON c.metric = m.metric AND c.split = s.split),
a AS (SELECT metric,
             sum(n_null) FILTER (WHERE split IN ('train', 'validation')) /
                 sum(n_pairs) FILTER (WHERE split IN ('train', 'validation')) AS null_share,
             sum(n_zero) FILTER (WHERE split IN ('train', 'validation')) /
                 sum(n_pairs) FILTER (WHERE split IN ('train', 'validation')) AS zero_share,
             max(n_null / n_pairs) AS msn, max(n_null) AS anynull
      FROM f GROUP BY metric)
SELECT metric, null_share, zero_share,
       CASE WHEN null_share > 0.4 OR zero_share > 0.95 OR msn > 0.95 THEN 'drop'
            WHEN anynull > 0 THEN 'impute' ELSE 'keep' END AS decision
FROM a
"""

LAG_FEATURES_SQL = f"""
WITH {_PANEL_CTE},
l AS (SELECT org, year, metric,
             lag(value, 1) OVER (PARTITION BY org, metric ORDER BY year) AS l1,
             lag(value, 2) OVER (PARTITION BY org, metric ORDER BY year) AS l2 FROM panel)
SELECT org, year, metric, 1 AS lag, l1 AS value FROM l
UNION ALL SELECT org, year, metric, 2, l2 FROM l
"""

DIFFERENCE_FEATURES_SQL = f"""
WITH {_PANEL_CTE},
d AS (SELECT org, year, metric, value - lag(value) OVER (PARTITION BY org, metric ORDER BY year) AS diff,
             row_number() OVER (PARTITION BY org, metric ORDER BY year) AS n FROM panel)
SELECT org, year, metric, diff FROM d WHERE n > 1
"""

WEIGHTED_STANDARDIZE_SQL = f"""
WITH {_PANEL_CTE},
cw AS (SELECT org, year, max(CAST(round_even(numerator + (denominator - numerator), 0) AS BIGINT)) AS w
       FROM (SELECT DISTINCT * FROM metric_values)
       WHERE frequency = 'annual' AND org LIKE 'Q%' AND metric = (SELECT metric FROM tgt) GROUP BY ALL),
pred AS (SELECT * FROM panel WHERE metric <> (SELECT metric FROM tgt)),
tr AS (SELECT p.metric, p.value, cw.w FROM pred p JOIN labels l USING (org, year) JOIN cw USING (org, year)
       WHERE l.split = 'train' AND p.value IS NOT NULL AND cw.w IS NOT NULL),
st AS (SELECT metric, sum(w) AS sw, sum(w * value) / sum(w) AS mean FROM tr GROUP BY 1),
sp AS (SELECT st.metric, st.mean, CASE WHEN st.sw > 1 THEN sqrt(sum(tr.w * (tr.value - st.mean) ^ 2) / (st.sw - 1)) END AS sd
       FROM tr JOIN st USING (metric) GROUP BY st.metric, st.mean, st.sw)
SELECT p.org, p.year, p.metric, sp.mean, sp.sd,
       CASE WHEN sp.sd <> 0 THEN (p.value - sp.mean) / sp.sd END AS scaled
FROM pred p LEFT JOIN sp USING (metric)
"""

EXPERIMENT_GRID_SQL = f"""
WITH tgt AS ({DEFAULT_PANEL_TARGET_SQL}),
b AS (SELECT max(year) - min(year) AS span
      FROM (SELECT DISTINCT * FROM metric_values)
      WHERE frequency = 'annual' AND org LIKE 'Q%' AND metric = (SELECT metric FROM tgt) AND value IS NOT NULL),
g AS (SELECT span, t.training_years, l.lagged_years, lt.lag_target
      FROM b, range(2, 7) t(training_years), range(0, 3) l(lagged_years), range(0, 2) lt(lag_target)
      WHERE t.training_years <= least(span, 6))
SELECT CAST(training_years AS INTEGER) AS training_years, CAST(lagged_years AS INTEGER) AS lagged_years,
       CAST(lag_target AS INTEGER) AS lag_target
FROM g WHERE training_years + lagged_years <= span AND training_years + lag_target <= span
"""
