import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.llm import repeats


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [8, 20, 41])
def test_equals_brute_force(spark, docs_of, length):
    rnd = random.Random(length)
    base = ["".join(rnd.choice("abé ") for _ in range(rnd.randint(0, 120))) for _ in range(12)]
    texts = [None, "", "é" * 90, "ab" * 60]
    for _ in range(50):
        a, b = rnd.choice(base), rnd.choice(base)
        texts.append(rnd.choice([a, a + b, a[:50] + "x" + b, a[10:60], "ab" * rnd.randint(0, 40)]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        found = {r["doc_id"]: r for r in repeats.remove_repeats(spark, docs_of(texts), length).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, expected in enumerate(brute_force(texts, length)):
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == expected
        assert row["text"] == (texts[i] or "") and row["score"] == "x"


def test_a_passage_of_many_texts_is_not_sorted_in_one_task(spark, docs_of, monkeypatch):
    # made-up texts: a passage shorter than the strings, one longer, and pairs that agree around the short one
    rnd = random.Random(1)
    word = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    short, long = word(30), word(70)
    texts = [word(60) + rnd.choice([short, long]) + word(60) for _ in range(300)]
    texts += [word(20) + text[50:100] + word(20) for text in texts[:40]] + texts[:3]
    sizes, sort = [], repeats._sorted_spans

    def watched(runs, length):
        sizes.extend(r["n"] for r in runs.groupBy("anchor").agg(F.sum(F.length("run")).alias("n")).collect())
        return sort(runs, length)

    monkeypatch.setattr(repeats, "_sorted_spans", watched)
    monkeypatch.setattr(repeats, "BATCH_BYTES", 2000)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(spark, docs_of(texts), 40).collect()}
    assert max(sizes, default=0) <= 2000
    for i, expected in enumerate(brute_force(texts, 40)):
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"], bytes(found[i]["kept"])) == expected


def test_empty_table(spark, docs_of):
    assert repeats.remove_repeats(spark, docs_of(["a"]).limit(0)).count() == 0


def test_cut_characters_are_dropped(spark):
    df = spark.createDataFrame([(bytearray("aé".encode()[:2]),)], "kept binary")
    assert df.select(repeats.as_text("kept").alias("t")).first()["t"] == "a"


def test_blind_trie_orders_groups():
    buffer = b"xxabcdxxabceXXabcdxxabba"
    groups = repeats.blind_trie_groups(buffer, [2, 8, 14, 20], 2, 4)
    assert [buffer[g[0]:g[0] + 4] for g in groups] == [b"abba", b"abcd", b"abce"]
    assert sorted(map(sorted, groups)) == [[2, 14], [8], [20]]
