import os

from panelkit.llm import language

# Made up for the test.
TEXTS = {"en": ["the house and the garden are near the river", "they were walking there with their friends"],
         "de": ["das Haus und der Garten liegen nicht weit vom Fluss", "sie gingen dort mit ihren Freunden spazieren"]}


def test_unseen_words_back_off(spark, docs_of):
    texts = [t for own in TEXTS.values() for t in own * 3]
    langs = [name for name, own in TEXTS.items() for _ in own * 3]
    model = language.train_language_model(docs_of(texts + [None, "x"], langs=langs + ["en", None]))
    asked = docs_of(["the other gardens", "Gartenhaus und Flussfreunde", None, "", "12 ²", "THERE THEY ARE"])
    found = {r["doc_id"]: r for r in language.identify_languages(spark, asked, model).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[2]["score"] == 0


def test_without_training_texts(spark, docs_of):
    empty = docs_of(["a"]).limit(0)
    model = language.train_language_model(empty)
    assert language.identify_languages(spark, docs_of(["some text"]), model).first()["lang_pred"] == "und"
    assert language.identify_languages(spark, empty, model).count() == 0


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, tables).filter("held_out").join(truth, "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count() > 0
