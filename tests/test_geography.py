import numpy as np
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.functions.geodesy import vincenty_inverse
from panelkit.operators import geography as geo
from panelkit.operators.nearest import candidate_pairs, nearest
from panelkit.plans import geography
from tests.helpers import check_against_sql

SQL_CASES = [
    (geography.catchment_proportions, geography.CATCHMENT_PROPORTIONS_SQL),
    (geography.org_to_region, geography.ORG_TO_REGION_SQL),
    (geography.org_record_edges, geography.ORG_RECORD_EDGES_SQL),
    (geography.band_population_shares, geography.BAND_POPULATION_SHARES_SQL),
    (geography.population_yoy_ratio, geography.POPULATION_YOY_RATIO_SQL),
    (geography.new_boundary_populations, geography.NEW_BOUNDARY_POPULATIONS_SQL),
    (geography.deprivation_quintile_shares, geography.DEPRIVATION_QUINTILE_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_geography_jobs_match_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    check_against_sql(job(spark, tables), tables, sql)


def test_vincenty_known_distance():
    # Flinders Peak to Buninyong, the classic Vincenty test line: 54972.271 m
    d = vincenty_inverse([-37.95103341666667], [144.42486788888888], [-37.65282113888889], [143.92649552777777])
    assert abs(d[0] - 54972.271) < 0.01
    assert vincenty_inverse([51.0], [0.0], [51.0], [0.0])[0] == 0.0


def brute_force_nearest(query: pd.DataFrame, ref: pd.DataFrame, n: int) -> pd.DataFrame:
    q = query.dropna(subset=["latitude", "longitude"])
    r = ref.dropna(subset=["latitude", "longitude"])
    out = []
    for _, row in q.iterrows():
        d = vincenty_inverse([row.latitude] * len(r), [row.longitude] * len(r), r.latitude, r.longitude)
        frame = pd.DataFrame({"org_code": row.org_code, "known_code": r.known_code.values, "distance_m": d})
        frame["rank"] = frame.distance_m.rank(method="average")
        out.append(frame[frame["rank"] <= n])
    return pd.concat(out) if out else pd.DataFrame(columns=["org_code", "known_code", "distance_m", "rank"])


def _compare(got: pd.DataFrame, want: pd.DataFrame):
    got = got.sort_values(["org_code", "known_code"]).reset_index(drop=True)
    want = want.sort_values(["org_code", "known_code"]).reset_index(drop=True)
    assert list(got.org_code) == list(want.org_code)
    assert list(got.known_code) == list(want.known_code)
    for a, b in zip(got.distance_m, want.distance_m):
        assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    assert list(got["rank"]) == list(want["rank"])


def test_grid_nearest_matches_brute_force_on_points(spark, data_root):
    points = spark.read.parquet(f"{data_root}/sf0.1/org_points.parquet")
    query = points.filter(F.col("org_code").startswith("R")).select("org_code", "latitude", "longitude")
    ref = points.filter(F.col("org_code").startswith("Q")).select(
        F.col("org_code").alias("known_code"), "latitude", "longitude")
    for n in (1, 2, 3):
        got = nearest(query, ref, n=n).toPandas()
        _compare(got, brute_force_nearest(query.toPandas(), ref.toPandas(), n))


def test_grid_nearest_ties_far_points_and_nulls(spark):
    # made-up locations: two reference points share a spot, one query sits on a
    # reference point, one query is on the far side of the earth, one has no coordinates
    query = spark.createDataFrame(
        [("A", 52.0, -1.0), ("B", -40.0, 170.0), ("C", None, None), ("D", 53.0, -2.0)],
        "org_code string, latitude double, longitude double")
    ref = spark.createDataFrame(
        [("K1", 52.5, -1.5), ("K2", 52.5, -1.5), ("K3", 51.0, 0.0), ("K4", 53.0, -2.0), ("K5", 10.0, 10.0)],
        "known_code string, latitude double, longitude double")
    for n in (1, 2, 4):
        got = nearest(query, ref, n=n).toPandas()
        _compare(got, brute_force_nearest(query.toPandas(), ref.toPandas(), n))


def test_distance_weights_rules(spark):
    pairs = spark.createDataFrame(
        [("A", "K1", 10.0, 1.0), ("A", "K2", 30.0, 2.0), ("B", "K1", 5.0, 1.0), ("C", "K1", 0.0, 1.5),
         ("C", "K2", 0.0, 1.5)], "org_code string, known_code string, distance_m double, rank double")
    from panelkit.operators.nearest import distance_weights
    w = {(r.org_code, r.known_code): r.weight for r in distance_weights(pairs).collect()}
    assert w[("A", "K1")] == pytest.approx(0.75) and w[("A", "K2")] == pytest.approx(0.25)
    assert w[("B", "K1")] == 1.0
    assert w[("C", "K1")] == 0.5 and w[("C", "K2")] == 0.5


def test_catchment_proportions_sum_to_one(spark, data_root):
    props = geography.catchment_proportions(spark, f"{data_root}/sf0.1")
    sums = props.groupBy("year", "provider_code").agg(F.sum("proportion").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_allocation_conserves_totals_and_keeps_unplaced_rows(spark):
    # made-up provider rows: P1 known in 2019 only, P2 never placed
    rows = spark.createDataFrame(
        [("m", 2019, None, 5, "monthly", "P1", 10.0, 20.0), ("m", 2018, None, 5, "monthly", "P1", 4.0, 8.0),
         ("m", 2019, None, 5, "monthly", "P2", 3.0, None)],
        "metric string, year int, quarter int, month int, frequency string, org string, numerator double, "
        "denominator double")
    props = spark.createDataFrame([(2019, "P1", "QA", 0.25), (2019, "P1", "QB", 0.75)],
                                  "year int, provider_code string, icb_code string, proportion double")
    out = {(r.year, r.org): r for r in geo.apply_catchment(rows, props).collect()}
    assert out[(2019, "QA")].numerator + out[(2019, "QB")].numerator == pytest.approx(10.0)
    assert out[(2019, "QB")].value == pytest.approx(0.5)
    assert out[(2019, None)].numerator == 0.0 and out[(2019, None)].value is None
    assert out[(2018, None)].denominator == 0.0


def test_catchment_allocation_runs_with_imputed_providers(spark, data_root):
    out = geography.catchment_allocation(spark, f"{data_root}/sf0.1")
    assert out.columns == ["metric", "year", "quarter", "month", "frequency", "org", "numerator", "denominator",
                           "value"]
    assert out.filter(F.col("org").startswith("Q")).count() > 0


def test_dense_points_form_few_pairs(spark):
    rnd = np.random.default_rng(4)
    spots = lambda name: [(f"{name}{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(rnd.uniform(51.45, 51.55, 1000), rnd.uniform(-0.2, 0.0, 1000)))]
    query = spark.createDataFrame(spots("q"), "org_code string, latitude double, longitude double")
    known = spark.createDataFrame(spots("k"), "known_code string, latitude double, longitude double")
    assert 2000 <= candidate_pairs(query, known, 2).count() < 60_000
