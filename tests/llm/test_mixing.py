from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.llm import mixing
from panelkit.llm.text import word_count


def test_targets_share_the_total(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # a stops at three times its size; b and c share the rest 2 to 1
    assert found["a"] == 30 and found[None] == 0
    assert found["b"] == pytest.approx(1320) and found["c"] == pytest.approx(660)


def test_mixture(spark, docs_of):
    texts = [" ".join(f"w{i}x{j}" for j in range(50 + i)) for i in range(90)] + [None, "", "one", "one"]
    sources = [["a", "b", None][i % 3] for i in range(len(texts))]
    ids = [*range(len(texts) - 1), len(texts) - 2]
    sources[-1] = sources[-2]
    docs = docs_of(texts, sources=sources, ids=ids)
    mixed = mixing.mix_sources(spark, docs)
    rows = mixed.collect()
    assert len(rows) == len(texts)
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((i, len((t or "").split())) for i, t in zip(ids, texts))
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert all(r["taken"] <= 3 * r["size"] for r in own)
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=2 * mixing.BLOCK_WORDS)
    again = mixing.mix_sources(spark, docs.repartition(5)).collect()
    assert Counter((r["doc_id"], r["taken"]) for r in rows) == Counter((r["doc_id"], r["taken"]) for r in again)
    taken = mixing.taken_texts(docs, mixed)
    assert taken.columns == docs.columns
    words = Counter()
    for r in taken.select("doc_id", word_count("text").alias("n"), "text").collect():
        words[r["doc_id"]] += r["n"]
        assert set(r["text"].split()) <= set(texts[r["doc_id"]].split())
    expected = Counter()
    for r in rows:
        expected[r["doc_id"]] += r["taken"]
    assert +words == +expected


def test_empty_table(spark, docs_of):
    assert mixing.mix_sources(spark, docs_of(["a"]).limit(0)).count() == 0


def test_blocks_are_permuted_and_shards_drawn(spark):
    for size in (1, 2, 3, 7, 64, 1000, 1025):
        place = mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(1))
        places = [r["place"] for r in spark.range(size).select("id", place.alias("place")).orderBy("id").collect()]
        assert sorted(places) == list(range(size))
    steps = Counter((b - a) % size for a, b in zip(places, places[1:]))
    assert max(steps.values()) < 10 and sum(a == b for a, b in enumerate(places)) < 10
    targets = spark.createDataFrame([(0, "a", 640_000, 1_280_000.0), (1, "b", 64_000, 32_000.0)],
                                    "source_no long, source string, source_size long, target double")
    draws = mixing.draw_blocks(targets, 64, 10).collect()
    blocks = Counter(r["block"] for r in draws if r["source_no"] == 0)
    assert len(blocks) == 10_000 and set(blocks.values()) == {2}
    assert Counter(r["source_no"] for r in draws) == {0: 20_000, 1: 500}
    # multinomial counts: the sum of their squared deviations has mean 9 and standard deviation 4.2
    counts = Counter(r["shard"] for r in draws if r["source_no"] == 0)
    assert 0.5 < sum((counts[s] - 2000) ** 2 / 2000 for s in range(10)) < 30
