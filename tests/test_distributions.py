import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelkit.plans import distributions
from panelkit.session import run_dir


def misplaced(values, value, p):
    """Distance in ranks between a value and the quantile ``p``; equal values cover a range of ranks."""
    first, last = sum(v < value for v in values) + 1, sum(v <= value for v in values)
    assert last >= first
    return max(first - p * len(values), p * len(values) - last, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_of_the_metric_table(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = distributions.metric_distribution_by_org(spark, path).collect()
    again = distributions.metric_distribution_by_org(spark, path).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    tables = {t: spark.read.parquet(f"{path}/{t}.parquet").toPandas() for t in ("metric_values", "metric_config")}
    config = tables["metric_config"]
    wanted = set(config[(config["domain"] == "Performance") & (config["status"].str.strip().str.lower() == "modelled")]["metric"])
    groups = defaultdict(list)
    rows = tables["metric_values"][["metric", "frequency", "org", "value"]].dropna()
    for metric, frequency, org, value in rows[rows["metric"].isin(wanted)].itertuples(index=False):
        groups[metric, frequency, org].append(value)
    assert {(r["metric"], r["frequency"], r["org"]) for r in found} == set(groups)
    for r in found:
        values = groups[r["metric"], r["frequency"], r["org"]]
        assert (r["n"], r["minimum"], r["maximum"]) == (len(values), min(values), max(values))
        for name, p in distributions.QUARTILES.items():
            assert misplaced(values, r[name], p) <= 0.01 * len(values) + 1


def test_new_periods_merge_without_reading_old_ones(spark):
    rnd = random.Random(5)
    rows = [("m", y, None, m, "monthly", "Q1", rnd.choice([0.0, rnd.gauss(0, 1)])) for y in (2020, 2021) for m in range(1, 13) for _ in range(900)]
    schema = "metric string, year int, quarter int, month int, frequency string, org string, value double"
    values, folder = spark.createDataFrame(rows, schema), run_dir(spark, "distributions-test")
    distributions.refresh_summaries(spark, values.filter("year = 2020"), folder)
    # changed values of a summarised period are not read again
    later = values.withColumn("value", F.when(F.col("year") == 2020, 1e9).otherwise(F.col("value")))
    [r] = distributions.merge_summaries(distributions.refresh_summaries(spark, later, folder)).collect()
    known = [v[-1] for v in rows]
    assert (r["n"], r["maximum"]) == (len(known), max(known))
    for name, p in distributions.QUARTILES.items():
        assert misplaced(known, r[name], p) <= 0.01 * len(known) + 1


def test_no_values(spark):
    empty = spark.createDataFrame([], "metric string, year int, quarter int, month int, frequency string, org string, value double")
    assert distributions.merge_summaries(distributions.refresh_summaries(spark, empty, run_dir(spark, "distributions-test"))).count() == 0
