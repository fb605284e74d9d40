from panelkit.plans import periods
from panelkit.sources import tables


def write_metrics(spark, folder) -> str:
    """A made-up metric table in which every row comes twice."""
    rows = [("m", 2020 + i // 12, None, i % 12 + 1, "monthly", f"Q{o}", None, 1.0, 2.0, 0.5) for o in range(5) for i in range(24)]
    spark.createDataFrame(rows + rows, tables.METRIC_SCHEMA).write.parquet(f"{folder}/metric_values.parquet")
    return str(folder)


def test_repeats_are_compared_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    found = tables.metric_values(spark, write_metrics(spark, tmp_path))
    assert found.count() == 120 and found.rdd.getNumPartitions() == 24


def test_quarters_shuffle_the_raw_rows_once(spark, tmp_path):
    out = periods.monthly_to_quarterly_mean(spark, write_metrics(spark, tmp_path))
    # the second shuffle is that of the finished quarters
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") == 2
    assert out.count() == 5 * 8
