import random
import re

import pytest
from pyspark.sql import functions as F

from panelkit.llm import contamination


def split(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def brute_force(texts, items, window):
    out = []
    for text in texts:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            size = min(window, len(item))
            phrases = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in phrases:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        out.append((len(words), len(hit), found - {None}))
    return out


@pytest.mark.parametrize("window, passes", [(3, 1000), (5, 2)])
def test_equals_brute_force(spark, docs_of, monkeypatch, window, passes):
    rnd = random.Random(window)
    word = lambda: rnd.choice(["the", "The", "a", "É", "é", "x1", "zeta", "λ", "rare" + str(rnd.randint(0, 9))])
    line = lambda n: "".join(word() + rnd.choice([" ", ", ", "\x00", "--\n"]) for _ in range(n))
    items = [(i % 11, line(rnd.randint(0, 9))) for i in range(14)] + [(None, "zeta zeta the a"), (20, None), (21, "..."), (22, "the")]
    quoted = [text for _, text in items if text]
    texts = [None, "", "-", "the " * 40, "zeta Zeta THE a", *(line(30) for _ in range(30))]
    texts += [line(5) + rnd.choice(quoted).upper() + line(4) for _ in range(30)]
    monkeypatch.setattr(contamination, "TERMS_PER_PASS", passes)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.find_contamination(spark, docs_of(texts), table, window).collect()}
    for i, expected in enumerate(brute_force(texts, items, window)):
        assert (found[i]["n_words"], found[i]["n_hit"], set(found[i]["items"])) == expected


def test_proximity_matches(spark, docs_of):
    texts = ["one two three four", "one two so three four", "one two so so so three four", "four three two one", "one two three"]
    words = contamination.store_words(spark, docs_of(texts))
    phrases = spark.createDataFrame([(["one", "two", "three", "four"],)], "phrase array<string>")
    found = contamination.find_phrases(spark, words, phrases, slack=1).join(words, "row")
    assert sorted((r["doc_id"], r["exact"]) for r in found.collect()) == [(0, True), (1, False)]


def test_repeated_ids_are_judged_one_by_one(spark, docs_of):
    items = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    rows = contamination.find_contamination(spark, docs_of(["a b c", "a b", "a b c"], ids=[1, 1, None]), items).collect()
    assert sorted((str(r["doc_id"]), r["n_hit"], r["items"]) for r in rows) == [("1", 0, []), ("1", 3, ["q"]), ("None", 3, ["q"])]


def test_empty_tables(spark, docs_of):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert contamination.find_contamination(spark, docs_of(["a"]).limit(0), items).count() == 0
    none = contamination.find_contamination(spark, docs_of(["a b"]), items.limit(0)).select("n_hit", F.size("items").alias("n")).first()
    assert (none["n_hit"], none["n"]) == (0, 0)
