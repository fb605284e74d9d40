import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import recode
from panelkit.plans import geography, modelling, reports, revisions
from panelkit.sources.provider_returns import KEY_COLUMNS, clean_returns
from tests.helpers import check_against_sql

METRIC_SCHEMA = ("metric string, year int, quarter int, month int, frequency string, org string, "
                 "numerator double, denominator double, value double")


def _weights(spark):
    pops = spark.createDataFrame(
        [("E01A", 2016, "female", "30", 60), ("E01A", 2016, "male ", "31", 40),
         ("E01B", 2016, "female", "5", 300), ("E01C", 2016, "male", "90+", 100),
         ("E01A", 2018, "female", "30", 100), ("E01B", 2018, "male", "7", 100), ("E01C", 2018, "male", "8", None),
         ("E06X", 2018, "male", "8", 999)],
        "area_code string, year int, sex string, age string, population long")
    lookup = spark.createDataFrame(
        [(y, a, a, "E02M", "E06X", "E38G1", "E54S1", q, 1.0)
         for y in (2016, 2018) for a, q in (("E01A", "QAA"), ("E01B", "QBB"), ("E01C", "QBB"))],
        "lookup_year int, lsoa11_code string, lsoa21_code string, msoa_code string, district_code string, "
        "ccg_code string, stp_code string, icb_code string, imd_score double")
    return recode.statistical_code_weights(pops, lookup)


def test_statistical_weights_sum_small_area_populations(spark):
    got = {(r.weight_year, r.code, r.icb_code): r.population for r in _weights(spark).collect()}
    assert got[(2016, "E38G1", "QAA")] == 100 and got[(2016, "E38G1", "QBB")] == 400
    assert got[(2016, "E54S1", "QAA")] == 100 and got[(2018, "E54S1", "QBB")] == 100


def test_recode_splits_older_codes_and_passes_others(spark):
    rows = spark.createDataFrame([
        ("m", 2014, None, 5, "monthly", "E38G1", 50.0, 100.0, 50.0),   # before the first weight year
        ("m", 2018, 1, None, "quarterly", "E54S1", 10.0, 20.0, 50.0),
        ("m", 2018, 1, None, "quarterly", "QAA", 1.0, 2.0, 50.0),
        ("m", 2023, None, 1, "monthly", "E54NEW", 3.0, 4.0, 75.0),      # newer code, no map: kept
        ("m", 2018, None, 1, "monthly", "E38UNKNOWN", 1.0, 1.0, 100.0),  # no weights: kept
        ("v", 2018, None, 1, "monthly", "E54S1", None, None, 7.0),      # value only
        ("m", 2018, None, 1, "monthly", "R0A", 1.0, 1.0, 100.0),        # provider: left out
    ], METRIC_SCHEMA)
    out = recode.recode_statistical_rows(rows, _weights(spark)).collect()
    got = {(r.metric, r.year, r.org): r for r in out}
    assert ("m", 2018, "R0A") not in got
    assert got[("m", 2023, "E54NEW")].numerator == 3.0
    assert got[("m", 2018, "E38UNKNOWN")].value == 100.0
    # 2014 uses the 2016 weights: QAA 100 of 500
    a = got[("m", 2014, "QAA")]
    assert math.isclose(a.numerator, 10.0) and math.isclose(a.denominator, 20.0) and math.isclose(a.value, 50.0)
    b = got[("m", 2014, "QBB")]
    assert math.isclose(b.numerator, 40.0) and math.isclose(b.denominator, 80.0)
    # 2018 weights: QAA 100, QBB 100 (a null population counts 0); the regional row stays separate
    qaa = [r for r in out if r.metric == "m" and r.year == 2018 and r.org == "QAA"]
    assert sorted(r.numerator for r in qaa) == [1.0, 5.0]
    v = got[("v", 2018, "QBB")]
    assert v.numerator is None and math.isclose(v.value, 7.0)


def test_coarsen_age_bands_matches_brute_force(spark):
    bands = ["0-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+"]
    rnd = random.Random(3)
    data = []
    for org in ("QAA", "QBB"):
        for b in bands:
            data.append((f"Smokers, age band {b} (%)", 2020, None, None, "annual", org,
                         float(rnd.randint(1, 50)), float(rnd.randint(100, 120)), 1.0))
    data.append(("Other metric", 2020, None, None, "annual", "QAA", 1.0, 2.0, 50.0))
    data.append(("Smokers, age band 0-9 (%)", 2020, None, None, "annual", "QAA", None, 100.0, None))
    out = recode.coarsen_age_bands(spark.createDataFrame(data, METRIC_SCHEMA)).collect()
    broad = {"0-9": "0-29", "10-19": "0-29", "20-29": "0-29", "30-39": "30-59", "40-49": "30-59",
             "50-59": "30-59", "60-69": "60+", "70-79": "60+", "80+": "60+"}
    expected = {}
    for row in data:
        name, org = row[0], row[5]
        if "age band" not in name:
            continue
        b = name.split("age band ")[1].split(" ")[0]
        key = (f"Smokers, age band {broad[b]} (%)", org)
        expected.setdefault(key, []).append(row)
    got = {(r.metric, r.org): r for r in out}
    assert got[("Other metric", "QAA")].value == 50.0
    assert len(out) == len(expected) + 1
    for key, rs in expected.items():
        num = sum(r[6] for r in rs if r[6] is not None)
        den = np.mean([r[7] for r in rs])
        assert math.isclose(got[key].numerator, num) and math.isclose(got[key].denominator, den)
        assert math.isclose(got[key].value, num / den * 100)


def test_retain_history_keeps_vanished_rows_null_safe(spark):
    prev = spark.createDataFrame([("a", 1, 1.0), ("b", None, 2.0), ("c", 3, 3.0)], "k string, d int, v double")
    cur = spark.createDataFrame([("a", 1, 10.0), ("b", None, 20.0)], "k string, d int, v double")
    got = sorted(tuple(r) for r in recode.retain_history(prev, cur, ["k", "d"]).collect())
    assert got == [("a", 1, 10.0), ("b", None, 20.0), ("c", 3, 3.0)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_retention_covers_every_earlier_key(spark, data_root, which):
    tables = f"{data_root}/{which}"
    raw = spark.read.parquet(f"{tables}/provider_returns.parquet")
    out = revisions.history_retention(spark, tables)
    newest, earlier = revisions.latest_release_split(raw)
    earlier_keys = clean_returns(earlier)[0].select(*KEY_COLUMNS).distinct()
    missing = earlier_keys.join(out.select(*KEY_COLUMNS).distinct(),
                                [earlier_keys[k].eqNullSafe(out[k]) for k in KEY_COLUMNS], "left_anti")
    assert missing.count() == 0
    cur = out.filter(F.col("origin") == "current").count()
    assert cur == clean_returns(newest)[0].count()
    # a retained key never also appears as current
    dup = (out.groupBy(*KEY_COLUMNS).agg(F.countDistinct("origin").alias("n")).filter("n > 1"))
    assert dup.count() == 0


def test_age_band_and_recode_jobs_run_on_tables(spark, data_root):
    tables = f"{data_root}/odd"
    rows = spark.read.parquet(f"{tables}/metric_values.parquet")
    q_rows = rows.filter(F.col("org").startswith("Q")).dropDuplicates().count()
    out = geography.ons_to_health_codes(spark, tables)
    assert out.filter(~(F.col("org").startswith("Q") | F.col("org").startswith("E"))).count() == 0
    assert out.filter(F.col("org").startswith("Q")).count() >= q_rows
    assert reports.age_band_coarsening(spark, tables).count() > 0


def _brute_knn(q, x, k):
    rng = np.nanmax(x, axis=0) - np.nanmin(x, axis=0)
    rng = np.where(rng > 0, rng, np.nan)
    out = q.copy()
    for i in range(len(q)):
        for v in range(q.shape[1]):
            if not np.isnan(q[i, v]):
                continue
            cands = []
            for j in range(len(x)):
                if np.isnan(x[j, v]):
                    continue
                terms = [abs(q[i, u] - x[j, u]) / rng[u] for u in range(q.shape[1])
                         if not (np.isnan(q[i, u]) or np.isnan(x[j, u]) or np.isnan(rng[u]))]
                cands.append((np.mean(terms) if terms else np.inf, j))
            cands.sort()
            if cands:
                out[i, v] = np.mean([x[j, v] for _, j in cands[:k]])
    return out


def test_knn_impute_job_fills_from_training_rows(spark, data_root):
    out = modelling.knn_impute(spark, f"{data_root}/sf0.1")
    assert out.filter(F.col("imputed") & F.col("value").isNull()).count() == 0
    assert out.select("fold").distinct().count() >= 2


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_retention_matches_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    check_against_sql(revisions.history_retention(spark, tables), tables, revisions.HISTORY_RETENTION_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_age_band_coarsening_matches_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    check_against_sql(reports.age_band_coarsening(spark, tables), tables, reports.AGE_BAND_COARSENING_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ons_to_health_codes_matches_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    check_against_sql(geography.ons_to_health_codes(spark, tables), tables, geography.ONS_TO_HEALTH_CODES_SQL)


def test_only_the_age_band_of_a_name_changes(spark):
    names = ["Smokers of 30-39 a day, age band 80-89 (%)", "Carers, age band 90+", "Falls, age band unknown"]
    df = spark.createDataFrame([(n,) for n in names], "metric string")
    assert [r[0] for r in df.select(recode.broad_age_band(F.col("metric"))).collect()] == [
        "Smokers of 30-39 a day, age band 60+ (%)", "Carers, age band 60+", "Falls, age band unknown"]


def test_bodies_without_people_do_not_stop_the_recoding(spark):
    rows = spark.createDataFrame([("m", 2018, None, None, "annual", "E54000001", None, None, 5.0), ("m", 2022, None, None, "annual", "E54000002", 1.0, 2.0, 0.5)],
                                 "metric string, year int, quarter int, month int, frequency string, org string, numerator double, denominator double, value double")
    weights = spark.createDataFrame([(2018, "E54000001", "QA", 0.0), (2018, "E54000001", "QB", 10.0)], "weight_year int, code string, icb_code string, population double")
    codes = spark.createDataFrame([("E54000002", "QC")], "code string, icb_code string")
    found = {r["org"]: r["value"] for r in recode.recode_statistical_rows(rows, weights, codes).collect()}
    assert found == {"QA": None, "QB": 5.0, "QC": 0.5}
