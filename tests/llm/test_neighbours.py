import numpy as np

from panelkit.llm import neighbours


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 300)
    rnd = np.random.default_rng(1)
    data = rnd.standard_normal((2000, 24)) + 4 * rnd.standard_normal((20, 24))[rnd.integers(0, 20, 2000)]
    data[100:160] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    # made up for the test: rows that take no part, and a repeated one
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [1.0]), (5400, [None] * 24), (None, data[0].tolist()), rows[100]]
    df = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "vec_id long, embedding array<double>, score double")
    found = {}
    for r in neighbours.nearest_vectors(spark, df, df.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 2000, 100))
    hits = 0
    for query, own in found.items():
        far = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        assert [rank for rank, _, _ in own] == list(range(1, 11)) and all(np.isclose(far[v], s) for _, v, s in own)
        far[query] = np.inf
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(2000), far))[:10].tolist()))
    assert hits >= 0.95 * 200
    assert [v for _, v, _ in found[0]] == list(range(100, 110))


def test_each_length_is_searched_by_itself(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)] + [(10 + i, [float(i), 1.0, 2.0]) for i in range(3)] + [(20, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(spark, df, df.filter("vec_id in (0, 10, 20)"), k=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 2.0), (10, 1, 11, 1.0), (10, 2, 12, 2.0)]


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r["query_id"], r["vec_id"]) for r in neighbours.nearest_vectors(spark, df, df.filter("vec_id = 0")).collect()] == [(0, 1)]
    assert neighbours.nearest_vectors(spark, df.limit(0), df).count() == 0


def test_chi_square_quantile():
    assert abs(neighbours.chi_square_quantile(0.95, 8) - 15.507) < 0.001
