import random

import pyarrow as pa
import pytest

from panelkit.llm import similarity
from panelkit.llm.components import connected_components
from panelkit.llm.text import small_batches


def shingles(text, words):
    parts = (text or "").lower().split()
    return {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


@pytest.mark.parametrize("words, percent", [(4, 85), (2, 60)])
def test_equals_brute_force(spark, docs_of, words, percent):
    rnd, texts = random.Random(words), [None, "", "  ", "A", "a"]
    some = lambda n: [rnd.choice("abcdefghij") + str(rnd.randint(0, 500)) for _ in range(n)]
    passage = some(60)
    for _ in range(30):
        base = some(rnd.choice([1, 3, 4, 5, 8, 20, 60, 150, 190, 400]))
        if rnd.random() < 0.5:
            base[:0] = passage
        for _ in range(rnd.randint(1, 7)):
            copy = list(base)
            for _ in range(int(rnd.random() * len(copy) * 0.06)):
                copy[rnd.randrange(len(copy))] = f"X{rnd.randint(0, 99999)}"
            texts.append(" ".join(copy))
    sets, root = [shingles(t, words) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_groups(spark, docs_of(texts), words, percent).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_one_of_each_group(spark, docs_of):
    text = " ".join(f"w{i}" for i in range(40))
    rows = docs_of([text, text, text + " end", "other words", None], ids=[7, 5, None, 3, 3])
    kept = similarity.one_of_each_group(spark, rows)
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["text"]) == [(3, "other words"), (5, text)]
    assert kept.columns == rows.columns and kept.count() == 3


def test_empty_table(spark, docs_of):
    assert similarity.similar_groups(spark, docs_of(["a"]).limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def test_small_batches_keep_all_rows():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(start, start + size))}) for start, size in ((0, 2500), (2500, 0), (2500, 10))]
    found = list(small_batches(batches, rows=1000))
    assert [b.num_rows for b in found] == [1000, 1000, 500, 10]
    assert [n for b in found for n in b.column("n").to_pylist()] == list(range(2510))
