import pytest
from pyspark.sql import functions as F

from panelkit.plans import modelling
from tests.helpers import check_against_sql

SQL_CASES = [
    (lambda spark, tables: modelling.load_panel(spark, tables)[0], modelling.MODELLING_PANEL_LONG_SQL),
    (modelling.case_weights, modelling.CASE_WEIGHTS_SQL),
    (modelling.year_split_labels, modelling.YEAR_SPLIT_LABELS_SQL),
    (modelling.region_folds, modelling.REGION_FOLDS_SQL),
    (modelling.variable_screen, modelling.VARIABLE_SCREEN_SQL),
    (modelling.lag_features, modelling.LAG_FEATURES_SQL),
    (modelling.difference_features, modelling.DIFFERENCE_FEATURES_SQL),
    (modelling.weighted_standardize, modelling.WEIGHTED_STANDARDIZE_SQL),
    (modelling.experiment_grid, modelling.EXPERIMENT_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__.strip("<>") for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.1", "sf0.01"])
def test_modelling_jobs_match_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    check_against_sql(job(spark, tables), tables, sql)


def test_panel_stops_on_unknown_metrics(spark, data_root):
    metrics = spark.read.parquet(f"{data_root}/sf0.01/metric_values.parquet")
    config = spark.read.parquet(f"{data_root}/sf0.01/metric_config.parquet")
    orgs = spark.read.parquet(f"{data_root}/sf0.01/org_records.parquet")
    with pytest.raises(modelling.UnknownMetricError):
        modelling.panel_long(metrics, config, orgs, "x", check_unknown=True)
    with pytest.raises(modelling.UnknownMetricError):
        modelling.modelling_panel_long(spark, f"{data_root}/sf0.01")


def test_annual_values_of_monthly_and_quarterly_series(spark):
    rows = [("m", "monthly", 2020, None, i + 1, "QA", 1.0 if i < 6 else 3.0, 1.0 if i < 6 else 3.0) for i in range(12)]
    rows += [("m", "monthly", 2021, None, 1, "QA", 9.0, 1.0), ("m", "monthly", 2020, None, 2, "QB", 5.0, None)]
    rows += [("q", "quarterly", 2019, 4, None, "QA", 8.0, 0.0)] + [("q", "quarterly", 2020, i, None, "QA", 4.0, 0.0) for i in (1, 2, 3)]
    rows += [("a", "annual", 2020, None, None, "QA", 7.0, 2.0), ("a", "monthly", 2020, None, 1, "QA", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "metric string, frequency string, year int, quarter int, month int, org string, value double, denominator double")
    df = df.withColumn("numerator", F.col("value") * F.col("denominator"))
    found = {(r["metric"], r["org"], r["year"]): r["value"] for r in modelling.annual_values(df).collect()}
    # 2021 is incomplete; quarter 4 of 2019 belongs to 2020
    assert found == {("m", "QA", 2020): 2.5, ("m", "QB", 2020): 5.0, ("q", "QA", 2020): 5.0, ("a", "QA", 2020): 7.0}
    sums = {(r["metric"], r["org"], r["year"]): (r["successes"], r["trials"]) for r in modelling.annual_values(df).collect()}
    assert sums[("m", "QA", 2020)] == (60.0, 24.0) and sums[("m", "QB", 2020)] == (None, None) and sums[("a", "QA", 2020)] == (14.0, 2.0)


def test_scaling_without_weights(spark):
    panel = spark.createDataFrame([("QA", 2020, "p", 1.0), ("QB", 2020, "p", 3.0)], "org string, year int, metric string, value double")
    weights = spark.createDataFrame([("QA", 2020, 0), ("QB", 2020, 0)], "org string, year int, weight long")
    labels = spark.createDataFrame([("QA", 2020, "train"), ("QB", 2020, "train")], "org string, year int, split string")
    rows = modelling.weighted_scaling(panel, weights, labels, "t").collect()
    assert len(rows) == 2 and all(r["mean"] is None and r["scaled"] is None for r in rows)


def test_random_split_shares_and_determinism(spark, data_root):
    tables = f"{data_root}/sf0.1"
    a = modelling.random_split(spark, tables, seed=7)
    b = modelling.random_split(spark, tables, seed=7).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    assert n > 100
    for split, p in [("train", 0.6), ("validation", 0.2), ("test", 0.2)]:
        share = a.filter(F.col("split") == split).count() / n
        assert abs(share - p) <= 3 * (p * (1 - p) / n) ** 0.5


def test_stratified_folds_balance(spark, data_root):
    folds = modelling.stratified_folds(spark, f"{data_root}/sf0.1", seed=3).toPandas()
    assert len(folds) > 0
    sizes = folds.groupby("stratum").size()
    assert sizes.max() - sizes.min() <= 1
    for _, grp in folds.groupby("stratum"):
        counts = grp.groupby("fold").size()
        assert counts.max() - counts.min() <= 1


def test_lag_is_row_based_and_difference_drops_first(spark):
    # made-up panel: one org with a gap year
    panel = spark.createDataFrame([("Q1", 2015, "m", 1.0), ("Q1", 2016, "m", 3.0), ("Q1", 2018, "m", 6.0)],
                                  "org string, year int, metric string, value double")
    lags = {(r.year, r.lag): r.value for r in modelling.lags_of(panel, 2).collect()}
    assert lags[(2018, 1)] == 3.0 and lags[(2018, 2)] == 1.0 and lags[(2015, 1)] is None
    diffs = {r.year: r.diff for r in modelling.differences_of(panel).collect()}
    assert diffs == {2016: 2.0, 2018: 3.0}
