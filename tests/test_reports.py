import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.plans import reports
from panelkit.sources.tables import METRIC_SCHEMA, read_table
from tests.helpers import check_against_sql

SQL_CASES = [
    (reports.metric_frequency_matrix, reports.METRIC_FREQUENCY_MATRIX_SQL),
    (reports.metric_description_summary, reports.METRIC_DESCRIPTION_SUMMARY_SQL),
    (reports.config_listing, reports.CONFIG_LISTING_SQL),
    (reports.metric_series_by_config, reports.METRIC_SERIES_BY_CONFIG_SQL),
    (reports.level_or_difference, reports.LEVEL_OR_DIFFERENCE_SQL),
    (reports.numerator_remainder_rows, reports.NUMERATOR_REMAINDER_ROWS_SQL),
    (reports.lagged_correlation, reports.LAGGED_CORRELATION_SQL),
    (reports.densify_region_series, reports.DENSIFY_REGION_SERIES_SQL),
    (lambda spark, tables: reports.metric_table_faults(read_table(spark, tables, "metric_values"), read_table(spark, tables, "metric_config")),
     reports.METRIC_TABLE_VALIDATE_SQL),
    (reports.best_model_per_setting, reports.BEST_MODEL_PER_SETTING_SQL),
    (reports.best_model_per_target, reports.BEST_MODEL_PER_TARGET_SQL),
    (reports.model_vs_baseline, reports.MODEL_VS_BASELINE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__.strip("<>") for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_report_jobs_match_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    check_against_sql(job(spark, tables), tables, sql)


def test_config_listing_is_sorted(spark, data_root):
    rows = reports.config_listing(spark, f"{data_root}/sf0.1").collect()
    keys = [(r.domain is None, r.domain or "", r.theme is None, r.theme or "", r.metric) for r in rows]
    assert keys == sorted(keys)


def test_approximate_deciles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = reports.metric_value_quantiles_approx(spark, tables).toPandas()
    raw = spark.read.parquet(f"{tables}/metric_values.parquet").filter(F.col("value").isNotNull()).toPandas()
    assert set(got.metric) == set(raw.metric)
    for metric, grp in raw.groupby("metric"):
        values = np.sort(grp.value.to_numpy())
        n = len(values)
        for row in got[got.metric == metric].itertuples():
            lo = np.searchsorted(values, row.q, side="left")
            hi = np.searchsorted(values, row.q, side="right")
            target = row.p * n
            # some rank of q lies within 1% of n of p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (metric, row.p)
            assert row.n == n


def test_validation_stops_on_unknown_metrics(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="faults-"), "faults")
    with pytest.raises(reports.MetricTableError):
        reports.validate_metric_table(spark, f"{data_root}/sf0.01", out)
    # the fault table is written before the run stops
    assert spark.read.parquet(out).filter(F.col("kind") == "unknown_metric").count() >= 1


def test_validation_lists_unknown_metrics_unless_strict(spark):
    tables = tempfile.mkdtemp(prefix="validate-")
    rows = [("known", 2020, None, None, "annual", "QA", None, 1.0, 2.0, 0.5), ("stray", 2020, None, None, "annual", "QA", None, 1.0, 2.0, 0.5),
            ("stray", 2021, None, None, "annual", "QB", None, 1.0, 2.0, 0.5)]
    spark.createDataFrame(rows, METRIC_SCHEMA).write.parquet(f"{tables}/metric_values.parquet")
    spark.createDataFrame([("known",)], "metric string").write.parquet(f"{tables}/metric_config.parquet")
    found = [tuple(r) for r in reports.metric_table_validate(spark, tables).collect()]
    assert found == [("unknown_metric", "stray", None, None, 2)]
    with pytest.raises(reports.MetricTableError):
        reports.metric_table_validate(spark, tables, strict=True)


def test_counted_metrics_have_data(spark, data_root):
    tables = f"{data_root}/sf0.1"
    assert reports.numerator_remainder_rows(spark, tables).count() > 0
    row = reports.lagged_correlation(spark, tables).first()
    assert row["n"] > 0 and row["metric_a"] != row["metric_b"] and -1 <= row["r"] <= 1
