"""Reporting and data-check jobs over the metric table, its configuration and the run log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.recode import coarsen_age_bands
from panelkit.plans.common import configured_metrics, status_norm
from panelkit.session import shared_dir
from panelkit.sources.tables import METRIC_COLUMNS, metric_values, read_table



class MetricTableError(RuntimeError):
    """The metric table names metrics that the configuration does not know."""


def _regional_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (metric_values(spark, tables_dir)
            .filter((F.col("frequency") == "annual") & F.col("org").startswith("Q")))


def metric_frequency_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which frequencies each metric is published at, with its row count (repeats included)."""
    rows = read_table(spark, tables_dir, "metric_values")
    return (rows.groupBy("metric")
            .agg(F.max((F.col("frequency") == "monthly").cast("int")).cast("boolean").alias("monthly"),
                 F.max((F.col("frequency") == "quarterly").cast("int")).cast("boolean").alias("quarterly"),
                 F.max((F.col("frequency") == "annual").cast("int")).cast("boolean").alias("annual"),
                 F.count(F.lit(1)).alias("n_rows")))


def metric_description_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric: domain, first and last year with data, five-number summary, mean, null count.

    Quartiles interpolate linearly between order statistics; ``percentile``
    holds one metric's annual regional values, a set bounded by regions x years.
    """
    rows = _regional_annual(spark, tables_dir)
    config = read_table(spark, tables_dir, "metric_config").select("metric", "domain")
    value = F.col("value")
    stats = (rows.groupBy("metric")
             .agg(F.min(F.when(value.isNotNull(), F.col("year"))).alias("min_year"),
                  F.max(F.when(value.isNotNull(), F.col("year"))).alias("max_year"),
                  F.min(value).alias("minimum"),
                  F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"),
                  F.avg(value).alias("mean"),
                  F.max(value).alias("maximum"),
                  F.count(F.when(value.isNull(), 1)).alias("n_null")))
    return (stats.join(config, "metric", "left")
            .select("domain", "metric", "min_year", "max_year", "minimum", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), "mean", F.col("_q")[2].alias("q3"), "maximum", "n_null"))


def metric_value_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of each metric's non-null values (all frequencies, orgs and repeats).

    ``percentile_approx`` keeps a bounded sketch per metric and merges partial
    sketches across partitions; rank error is at most ``n / accuracy``.
    """
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    rows = read_table(spark, tables_dir, "metric_values").filter(F.col("value").isNotNull())
    q = (rows.groupBy("metric")
         .agg(F.percentile_approx("value", probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("n")))
    return (q.select("metric", "n", F.posexplode("_q").alias("_i", "q"))
            .select("metric", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
                    "q", "n"))


def config_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured metrics (include or modelled) by domain and theme, targets flagged."""
    config = configured_metrics(read_table(spark, tables_dir, "metric_config"))
    return (config.select("domain", "theme", "metric", (status_norm() == "modelled").alias("is_target"),
                          "numerator_description", "denominator_description")
            .orderBy(F.asc_nulls_last("domain"), F.asc_nulls_last("theme"), F.asc_nulls_last("metric")))


def metric_series_by_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numerator, denominator and value series of configured metrics at regional level, long form."""
    config = configured_metrics(read_table(spark, tables_dir, "metric_config")).select("metric", "domain")
    rows = metric_values(spark, tables_dir).filter(F.col("org").startswith("Q")).join(F.broadcast(config), "metric")
    return (rows.unpivot(["domain", "metric", "frequency", "year", "quarter", "month", "org"],
                         ["numerator", "denominator", "value"], "measure", "amount"))


def age_band_coarsening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured metric rows with ten-year 'age band' metrics collapsed into 0-29, 30-59 and 60+.

    Numerators of the bands that meet add up and their denominators are
    averaged; metrics without an age band pass through unchanged.
    """
    keep = configured_metrics(read_table(spark, tables_dir, "metric_config")).select("metric")
    rows = metric_values(spark, tables_dir).join(F.broadcast(keep), "metric", "left_semi")
    return coarsen_age_bands(rows)


def level_or_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric: count of negative values and whether the values look like levels or differences."""
    rows = read_table(spark, tables_dir, "metric_values")
    return (rows.groupBy("metric").agg(F.count(F.when(F.col("value") < 0, 1)).alias("n_negative"))
            .withColumn("kind", F.when(F.col("n_negative") > 0, "difference").otherwise("level")))


def numerator_remainder_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The target's numerator and remainder (denominator - numerator) as two extra annual metrics."""
    target = target or best_counted_metrics(spark, tables_dir)[0]
    rows = metric_values(spark, tables_dir).filter((F.col("frequency") == "annual") & (F.col("metric") == target))
    return rows.select(
        F.explode(F.array(
            F.struct(F.concat("metric", F.lit(" numerator")).alias("metric"), F.col("numerator").alias("value")),
            F.struct(F.concat("metric", F.lit(" remainder")).alias("metric"),
                     (F.col("denominator") - F.col("numerator")).alias("value")))).alias("_r"),
        "year", "org").select("_r.metric", "year", "org", "_r.value")


def best_counted_metrics(spark: SparkSession, tables_dir: str) -> list[str | None]:
    """The two configured metrics with the most annual regional numerators: defaults of the jobs that need such rows."""
    counted = _regional_annual(spark, tables_dir).filter(F.col("numerator").isNotNull()).groupBy("metric").agg(F.count("*").alias("n"))
    rows = (configured_metrics(read_table(spark, tables_dir, "metric_config")).join(counted, "metric", "left")
            .orderBy(F.desc(F.coalesce("n", F.lit(0))), "metric").select("metric").limit(2).collect())
    return [*(r["metric"] for r in rows), None, None][:2]


def lagged_correlation(spark: SparkSession, tables_dir: str, metric_a: str | None = None,
                       metric_b: str | None = None) -> DataFrame:
    """Pearson correlation of metric a's numerator with metric b's numerator one year earlier."""
    if not metric_a or not metric_b:
        first, second = best_counted_metrics(spark, tables_dir)
        metric_a, metric_b = metric_a or first, metric_b or second
    rows = _regional_annual(spark, tables_dir)
    a = rows.filter(F.col("metric") == metric_a).select("org", "year", F.col("numerator").alias("x"))
    b = rows.filter(F.col("metric") == metric_b).select("org", (F.col("year") + 1).alias("year"),
                                                        F.col("numerator").alias("y"))
    pairs = a.join(b, ["org", "year"]).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("_r"),
                    F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    return agg.select(F.lit(metric_a).alias("metric_a"), F.lit(metric_b).alias("metric_b"), "n",
                      F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")).alias("r"))


def densify_region_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every regional body for every period of each metric; missing counts filled with zero."""
    rows = metric_values(spark, tables_dir).filter(F.col("org").startswith("Q")).drop("org_name").distinct()
    keys = ["metric", "year", "quarter", "month", "frequency"]
    # one row: the list of all regional bodies, a fixed set
    bodies = rows.agg(F.collect_set("org").alias("_orgs"))
    grid = (rows.select(*keys).distinct().join(F.broadcast(bodies)).withColumn("org", F.explode("_orgs")).drop("_orgs"))
    facts = rows.select(*[F.col(c).alias("_r_" + c) for c in [*keys, "org", "numerator", "denominator", "value"]])
    cond = [grid[k].eqNullSafe(facts["_r_" + k]) for k in [*keys, "org"]]
    hit = F.col("_r_metric").isNotNull()
    return (grid.join(facts, cond, "left")
            .select(*keys, "org",
                    F.when(hit, F.col("_r_numerator")).otherwise(F.lit(0.0)).alias("numerator"),
                    F.when(hit, F.col("_r_denominator")).otherwise(F.lit(0.0)).alias("denominator"),
                    F.col("_r_value").alias("value")))


def metric_table_faults(metrics: DataFrame, config: DataFrame) -> DataFrame:
    """Faults of the metric table: kind, metric, org, year, n."""
    rows = metrics.select(*METRIC_COLUMNS)
    unknown = (rows.join(config.select("metric"), "metric", "left_anti")
               .groupBy("metric").agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("unknown_metric").alias("kind"), "metric", F.lit(None).cast("string").alias("org"),
                       F.lit(None).cast("int").alias("year"), "n"))
    dupes = (rows.groupBy(*METRIC_COLUMNS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
             .select(F.lit("duplicate_row").alias("kind"), "metric", "org", "year", "n"))
    freq, q, m = F.col("frequency"), F.col("quarter"), F.col("month")
    bad_period = (((freq == "monthly") & (m.isNull() | ~m.between(1, 12) | q.isNotNull()))
                  | ((freq == "quarterly") & (~q.between(1, 4) | m.isNotNull()))
                  | ((freq == "annual") & (q.isNotNull() | m.isNotNull())))
    bad_value = (F.col("numerator").isNotNull() & F.col("denominator").isNotNull() & (F.col("denominator") != 0)
                 & F.col("value").isNull())
    flagged = rows.select("metric", "org", "year",
                          F.explode(F.array(F.when(bad_period, F.lit("bad_period")),
                                            F.when(bad_value, F.lit("bad_value")))).alias("kind"))
    others = (flagged.filter(F.col("kind").isNotNull())
              .groupBy("kind", "metric", "org", "year").agg(F.count(F.lit(1)).alias("n")))
    return unknown.unionByName(dupes).unionByName(others)


def validate_metric_table(spark: SparkSession, tables_dir: str, out_dir: str, strict: bool = True) -> DataFrame:
    """Write the fault table to ``out_dir`` and return it; if ``strict``, raise ``MetricTableError`` when metrics are unknown."""
    faults = metric_table_faults(read_table(spark, tables_dir, "metric_values"),
                                 read_table(spark, tables_dir, "metric_config"))
    faults.write.parquet(out_dir)
    written = spark.read.parquet(out_dir)
    if strict:
        unknown = [r.metric for r in written.filter(F.col("kind") == "unknown_metric").select("metric").limit(20).collect()]
        if unknown:
            raise MetricTableError(f"metrics missing from the configuration: {unknown}")
    return written


def metric_table_validate(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Write the fault table of the metric table under the shared directory and return it.

    If ``strict``, raises ``MetricTableError`` after writing when metrics are unknown.
    """
    return validate_metric_table(spark, tables_dir, shared_dir(spark, "panelkit", "metric_table_faults", uuid.uuid4().hex), strict)


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs").filter(F.col("test_value").isNotNull())


def best_model_per_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best runs per target, model type and target type: lowest test error, then fewest training years."""
    g = ["target_variable", "model_type", "target_type"]
    runs = _runs(spark, tables_dir)
    runs = (runs.withColumn("_best", F.min("test_value").over(Window.partitionBy(*g)))
            .filter(F.col("test_value") == F.col("_best")))
    runs = (runs.withColumn("_fewest", F.min("training_years").over(Window.partitionBy(*g)))
            .filter(F.col("training_years") == F.col("_fewest")))
    return runs.select("run_id", *g, "training_years", "lagged_years", "lagged_target_years", "test_value")


def best_model_per_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single winning run per target, with whether it beats each naive baseline."""
    order = Window.partitionBy("target_variable").orderBy("test_value", "training_years", "lagged_years", "run_id")
    best = _runs(spark, tables_dir).withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1)
    return best.select("target_variable", "run_id", "model_type", "target_type", "training_years", "lagged_years",
                       "test_value", (F.col("test_value") < F.col("baseline_last_year")).alias("beats_last_year"),
                       (F.col("test_value") < F.col("baseline_linear")).alias("beats_linear"))


def model_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's test error next to the two naive baselines, with runs counted per group."""
    g = ["target_variable", "model_type", "target_type"]
    runs = _runs(spark, tables_dir).withColumn("n_group", F.count(F.lit(1)).over(Window.partitionBy(*g)))
    sources = F.array(
        F.struct(F.lit("model").alias("source"), F.col("test_value").alias("score")),
        F.struct(F.lit("same as last year").alias("source"), F.col("baseline_last_year").alias("score")),
        F.struct(F.lit("linear (3 years)").alias("source"), F.col("baseline_linear").alias("score")))
    long = runs.select("run_id", *g, "n_group", "test_value", F.explode(sources).alias("_s"))
    return (long.filter((F.col("_s.source") != "linear (3 years)") | F.col("_s.score").isNotNull())
            .select("run_id", *g, F.col("_s.source").alias("source"), F.col("_s.score").alias("score"), "n_group",
                    F.when(F.col("_s.source") != "model", F.col("_s.score") < F.col("test_value")).alias("better")))


AGE_BAND_COARSENING_SQL = r"""
WITH r AS (SELECT metric, year, quarter, month, frequency, org, numerator, denominator, value
           FROM (SELECT DISTINCT * FROM metric_values)
           WHERE metric IN (SELECT metric FROM metric_config WHERE lower(trim(status)) IN ('include', 'modelled'))),
c AS (SELECT regexp_replace(metric, '(age band\D*)\d+(-\d+|\+)', '\1' ||
                           CASE WHEN try_cast(regexp_extract(metric, 'age band\D*(\d+)', 1) AS INT) < 30 THEN '0-29'
                                WHEN try_cast(regexp_extract(metric, 'age band\D*(\d+)', 1) AS INT) < 60 THEN '30-59' ELSE '60+' END) AS metric, year, quarter, month, frequency, org,
             sum(numerator) AS numerator, avg(denominator) AS denominator
      FROM r WHERE contains(metric, 'age band') GROUP BY ALL)
SELECT * FROM r WHERE NOT contains(metric, 'age band')
UNION ALL
SELECT metric, year, quarter, month, frequency, org, numerator, denominator,
       CASE WHEN denominator <> 0 THEN numerator / denominator * 100 END AS value
FROM c
"""

METRIC_FREQUENCY_MATRIX_SQL = """
SELECT metric, bool_or(frequency = 'monthly') AS monthly, bool_or(frequency = 'quarterly') AS quarterly,
       bool_or(frequency = 'annual') AS annual, count(*) AS n_rows
FROM metric_values GROUP BY metric
"""

METRIC_DESCRIPTION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
           FROM metric_values WHERE frequency = 'annual' AND org LIKE 'Q%')
SELECT c.domain, r.metric, min(CASE WHEN value IS NOT NULL THEN year END) AS min_year,
       max(CASE WHEN value IS NOT NULL THEN year END) AS max_year, min(value) AS minimum,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, avg(value) AS mean,
       quantile_cont(value, 0.75) AS q3, max(value) AS maximum, count(*) FILTER (WHERE value IS NULL) AS n_null
FROM r LEFT JOIN metric_config c USING (metric) GROUP BY c.domain, r.metric
"""

CONFIG_LISTING_SQL = """
SELECT domain, theme, metric, lower(trim(status)) = 'modelled' AS is_target, numerator_description,
       denominator_description
FROM metric_config WHERE lower(trim(status)) IN ('include', 'modelled')
ORDER BY domain NULLS LAST, theme NULLS LAST, metric NULLS LAST
"""

METRIC_SERIES_BY_CONFIG_SQL = """
WITH r AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
           FROM metric_values WHERE org LIKE 'Q%'),
c AS (SELECT metric, domain FROM metric_config WHERE lower(trim(status)) IN ('include', 'modelled')),
j AS (SELECT c.domain, r.* FROM r JOIN c USING (metric))
SELECT domain, metric, frequency, year, quarter, month, org, 'numerator' AS measure, numerator AS amount FROM j
UNION ALL SELECT domain, metric, frequency, year, quarter, month, org, 'denominator', denominator FROM j
UNION ALL SELECT domain, metric, frequency, year, quarter, month, org, 'value', value FROM j
"""

LEVEL_OR_DIFFERENCE_SQL = """
SELECT metric, count(*) FILTER (WHERE value < 0) AS n_negative,
       CASE WHEN count(*) FILTER (WHERE value < 0) > 0 THEN 'difference' ELSE 'level' END AS kind
FROM metric_values GROUP BY metric
"""

BEST_COUNTED_METRICS_SQL = """
SELECT c.metric, row_number() OVER (ORDER BY count(v.numerator) DESC, c.metric) AS place
FROM metric_config c LEFT JOIN (SELECT DISTINCT * FROM metric_values WHERE frequency = 'annual' AND org LIKE 'Q%') v USING (metric)
WHERE lower(trim(c.status)) IN ('include', 'modelled') GROUP BY 1
"""

NUMERATOR_REMAINDER_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
           FROM metric_values WHERE frequency = 'annual' AND metric = (SELECT metric FROM ({BEST_COUNTED_METRICS_SQL}) WHERE place = 1))
SELECT metric || ' numerator' AS metric, year, org, numerator AS value FROM r
UNION ALL SELECT metric || ' remainder', year, org, denominator - numerator FROM r
"""

LAGGED_CORRELATION_SQL = f"""
WITH r AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
           FROM metric_values WHERE frequency = 'annual' AND org LIKE 'Q%'),
best AS ({BEST_COUNTED_METRICS_SQL}),
ma AS (SELECT metric FROM best WHERE place = 1),
mb AS (SELECT metric FROM best WHERE place = 2),
p AS (SELECT a.numerator AS x, b.numerator AS y
      FROM r a JOIN r b ON a.org = b.org AND a.year = b.year + 1
      WHERE a.metric = (SELECT metric FROM ma) AND b.metric = (SELECT metric FROM mb)
        AND a.numerator IS NOT NULL AND b.numerator IS NOT NULL)
SELECT (SELECT metric FROM ma) AS metric_a, (SELECT metric FROM mb) AS metric_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
FROM p
"""

DENSIFY_REGION_SERIES_SQL = """
WITH r AS (SELECT DISTINCT metric, year, quarter, month, frequency, org, numerator, denominator, value
           FROM (SELECT DISTINCT * FROM metric_values) WHERE org LIKE 'Q%'),
p AS (SELECT DISTINCT metric, year, quarter, month, frequency FROM r),
o AS (SELECT DISTINCT org FROM r),
g AS (SELECT * FROM p, o)
SELECT g.metric, g.year, g.quarter, g.month, g.frequency, g.org,
       CASE WHEN r.metric IS NULL THEN 0 ELSE r.numerator END AS numerator,
       CASE WHEN r.metric IS NULL THEN 0 ELSE r.denominator END AS denominator, r.value
FROM g LEFT JOIN r ON g.metric = r.metric AND g.year = r.year AND g.quarter IS NOT DISTINCT FROM r.quarter
  AND g.month IS NOT DISTINCT FROM r.month AND g.frequency = r.frequency AND g.org = r.org
"""

METRIC_TABLE_VALIDATE_SQL = """
WITH u AS (SELECT 'unknown_metric' AS kind, metric, CAST(NULL AS VARCHAR) AS org, CAST(NULL AS INTEGER) AS year,
                  count(*) AS n
           FROM metric_values WHERE metric NOT IN (SELECT metric FROM metric_config) GROUP BY metric),
d AS (SELECT 'duplicate_row' AS kind, metric, org, year, count(*) AS n FROM metric_values
      GROUP BY metric, year, quarter, month, frequency, org, org_name, numerator, denominator, value
      HAVING count(*) > 1),
f AS (SELECT metric, org, year,
             (frequency = 'monthly' AND (month IS NULL OR month NOT BETWEEN 1 AND 12 OR quarter IS NOT NULL))
             OR (frequency = 'quarterly' AND (quarter NOT BETWEEN 1 AND 4 OR month IS NOT NULL))
             OR (frequency = 'annual' AND (quarter IS NOT NULL OR month IS NOT NULL)) AS bad_period,
             numerator IS NOT NULL AND denominator IS NOT NULL AND denominator <> 0 AND value IS NULL AS bad_value
      FROM metric_values),
o AS (SELECT 'bad_period' AS kind, metric, org, year, count(*) AS n FROM f WHERE bad_period GROUP BY ALL
      UNION ALL
      SELECT 'bad_value', metric, org, year, count(*) FROM f WHERE bad_value GROUP BY ALL)
SELECT * FROM u UNION ALL SELECT * FROM d UNION ALL SELECT * FROM o
"""

BEST_MODEL_PER_SETTING_SQL = """
WITH r AS (SELECT * FROM model_runs WHERE test_value IS NOT NULL),
a AS (SELECT * FROM r WHERE test_value = (SELECT min(test_value) FROM r r2 WHERE r2.target_variable = r.target_variable
          AND r2.model_type = r.model_type AND r2.target_type = r.target_type)),
b AS (SELECT * FROM a WHERE training_years = (SELECT min(training_years) FROM a a2
          WHERE a2.target_variable = a.target_variable AND a2.model_type = a.model_type AND a2.target_type = a.target_type))
SELECT run_id, target_variable, model_type, target_type, training_years, lagged_years, lagged_target_years, test_value
FROM b
"""

BEST_MODEL_PER_TARGET_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY target_variable
                     ORDER BY test_value, training_years, lagged_years, run_id) AS rn
           FROM model_runs WHERE test_value IS NOT NULL)
SELECT target_variable, run_id, model_type, target_type, training_years, lagged_years, test_value,
       test_value < baseline_last_year AS beats_last_year, test_value < baseline_linear AS beats_linear
FROM r WHERE rn = 1
"""

MODEL_VS_BASELINE_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY target_variable, model_type, target_type) AS n_group
           FROM model_runs WHERE test_value IS NOT NULL)
SELECT run_id, target_variable, model_type, target_type, 'model' AS source, test_value AS score, n_group,
       CAST(NULL AS BOOLEAN) AS better FROM r
UNION ALL
SELECT run_id, target_variable, model_type, target_type, 'same as last year', baseline_last_year, n_group,
       baseline_last_year < test_value FROM r
UNION ALL
SELECT run_id, target_variable, model_type, target_type, 'linear (3 years)', baseline_linear, n_group,
       baseline_linear < test_value FROM r WHERE baseline_linear IS NOT NULL
"""
