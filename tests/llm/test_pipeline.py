import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of water house with from this river stone light under after before garden winter summer morning people little".split(),
         "de": "der und von wasser haus mit aus dieser fluss stein licht unter nach vor garten winter sommer morgen leute kleine".split()}


@pytest.fixture(scope="module")
def texts():
    """Made-up documents in two languages, a near copy, a passage in two documents, and rows that hold no text."""
    rnd = random.Random(7)
    prose = lambda lang, n: " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", "", "s", "er"]) for _ in range(n))
    rows = {i: prose("en" if i % 2 else "de", 150) for i in range(60)}
    rows[60] = rows[1].replace(rows[1].split()[75], "changed", 1)
    passage = prose("en", 70)
    rows |= {61: f"{prose('en', 120)} {passage} {prose('en', 90)}", 62: f"{prose('en', 100)} {passage} {prose('en', 130)}"}
    return rows | {63: None, 64: "", 65: "12 34 56"}, passage


@pytest.fixture(scope="module")
def stages(spark, texts, tmp_path_factory):
    """What every stage returns when it reads the stage before it."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i in (3, 63) else "en" if i % 2 or i > 59 else "de", None if i == 5 else f"s{i % 3}", len(t or "")) for i, t in texts[0].items()]
    docs, found = spark.createDataFrame(rows, DOC_SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = found[name] = spark.read.parquet(f"{folder}/{name}")
    return found


def test_documents_without_a_language_go(stages):
    kept = {r["doc_id"]: r for r in stages["language"].collect()}
    assert set(kept) == set(range(63)) and kept[3]["lang"] == "en"


def test_one_of_two_near_copies_stays(stages):
    assert {r["doc_id"] for r in stages["near duplicates"].collect()} in (set(range(63)) - {1}, set(range(63)) - {60})


def test_shared_passages_go_and_the_rest_stays(stages, texts):
    before = {r["doc_id"]: r["text"] for r in stages["near duplicates"].collect()}
    after = {r["doc_id"]: r for r in stages["repeated passages"].collect()}
    assert set(after) == set(before)
    for i, r in after.items():
        assert (r["text"] == before[i]) == (i not in (61, 62)) and r["n_chars"] == len(r["text"])
        assert texts[1][20:-20] not in r["text"]


def test_all_but_the_last_stage_keep_the_columns(stages):
    assert all(df.schema.simpleString() == stages["language"].schema.simpleString() for name, df in stages.items() if name != "packing")


def test_packing_holds_every_mixed_document(stages):
    mixed = {r["doc_id"] for r in stages["source mixture"].collect()}
    pieces = stages["packing"].groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert mixed and {r["doc_id"] for r in stages["packing"].select("doc_id").distinct().collect()} == mixed
    assert pieces.filter("n > 1024").isEmpty()


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOC_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
