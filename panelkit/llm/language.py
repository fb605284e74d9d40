"""Identify the language of texts by their words, backing off to character n-grams for unseen words.

Every known word has a log frequency per language. A word that the model has not seen is scored by its longest known
character n-grams: those of five characters, or else four, and so on down to single letters. The model is counted by
Spark on a bounded sample of labelled texts and is small enough to be sent to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import read_table, small_batches

# Bounds of the model: texts it is counted on per language, and entries it keeps (the most frequent).
TRAINING_TEXTS = 4000
MODEL_WORDS = 100_000
MODEL_GRAMS = 100_000
LONGEST_GRAM = 5
SMOOTHING = 0.5
# Unseen words that a task remembers.
CACHED_WORDS = 50_000
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class FrequencyTable:
    """Log frequencies: a row of ``logs`` for each of ``keys``, a column for each language."""

    keys: pa.StringArray
    logs: np.ndarray

    def places(self) -> dict[str, int]:
        """The row of each key; an array object per key would take several times the memory."""
        return {key.as_py(): i for i, key in enumerate(self.keys)}


@dataclass
class LanguageModel:
    languages: list[str]
    words: FrequencyTable
    grams: FrequencyTable


class Identifier:
    """A model made ready for look-ups, with the scores of unseen words that it met last."""

    def __init__(self, model: LanguageModel):
        self.languages, self.word_logs, self.gram_logs = model.languages, model.words.logs, model.grams.logs
        self.words, self.grams = model.words.places(), model.grams.places()
        self.unseen: dict[str, np.ndarray] = {}

    def back_off(self, word: str) -> np.ndarray:
        """Log frequency per language of an unseen word, from its longest known n-grams."""
        padded, grams = f" {word} ", self.grams
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            found = [g for i in range(len(padded) - n + 1) if (g := grams.get(padded[i : i + n])) is not None]
            if found:
                return self.gram_logs[found].sum(axis=0) / len(found)
        return np.zeros(len(self.languages))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Most likely language of a text and its probability; ``und`` and 0 without letters or without a model."""
        words = LETTERS.findall(text.lower()) if text else []
        # the pattern also admits number signs such as superscripts
        if not self.languages or not any(map(str.isalpha, words)) and not any(map(str.isalpha, "".join(words))):
            return UNKNOWN, 0.0
        known, unseen, places, scores = self.words, self.unseen, [], []
        for word in words:
            if (place := known.get(word)) is not None:
                places.append(place)
                continue
            if (score := unseen.get(word)) is None:
                if len(unseen) >= CACHED_WORDS:
                    unseen.clear()
                score = unseen[word] = self.back_off(word)
            scores.append(score)
        total = self.word_logs[np.array(places, np.int64)].sum(axis=0, dtype=float)
        if scores:
            total = total + np.array(scores).sum(axis=0, dtype=float)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], totals: dict[str, float], limit: int) -> FrequencyTable:
    """The ``limit`` most frequent keys with their smoothed log frequency in each language."""
    sums = [F.coalesce(F.sum(F.when(F.col("lang") == name, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    rows = counts.groupBy(key).agg(F.sum("n").alias("n"), *sums).orderBy(F.desc("n"), key).limit(limit).toArrow().combine_chunks()
    size = np.array([totals.get(name, 0) for name in languages], dtype=float) + SMOOTHING * max(1, len(rows))
    held = np.stack([rows[f"n{i}"].to_numpy().astype(float) for i in range(len(languages))], axis=1)
    return FrequencyTable(pa.array(rows[key].to_pylist(), pa.string()), np.log((held + SMOOTHING) / size).astype(np.float32))


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Count words and n-grams per language on at most about ``training_texts`` texts of each language.

    Rows without text or language are ignored. The sample is fixed by a hash of the text, so reruns agree.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        nothing = FrequencyTable(pa.array([], pa.string()), np.zeros((0, 0), np.float32))
        return LanguageModel([], nothing, nothing)
    share = F.lit(1.0)
    for name, size in sizes.items():
        if size > training_texts:
            share = F.when(F.col("lang") == name, training_texts / size).otherwise(share)
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")).persist())
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    # every n-gram of a word, with a blank on either side for its start and end
    padded = words.filter("n > 1").withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
    grams = (padded.withColumn("size", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM)))).filter("size <= length(word)")
             .select("lang", "n", F.explode(F.expr("transform(sequence(1, length(word) - size + 1), i -> substring(word, i, size))")).alias("gram"))
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    model = LanguageModel(languages, _log_frequencies(words, "word", languages, totals, MODEL_WORDS),
                          _log_frequencies(grams, "gram", languages, totals, MODEL_GRAMS))
    words.unpersist()
    return model


def identify_languages(spark: SparkSession, df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; columns of ``df`` with these names are replaced.

    Texts without letters and null texts are ``und`` with score 0. Whole texts are read.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(shared.value)
        for batch in small_batches(batches):
            found = [identifier.identify(text.as_py()) for text in batch.column(text_col)]
            columns = dict(zip(batch.schema.names, batch.columns))
            yield pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array([x for x, _ in found], pa.string()),
                                                        "score": pa.array([s for _, s in found], pa.float64())})

    df = df.drop(*{"lang_pred", "score"} - {text_col})
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def held_out(id_col: str = "doc_id"):
    """A quarter of the ids, kept out of training: checksum of the id as text, modulo 4, equals 2."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return (identify_languages(spark, docs.select("doc_id", held_out().alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
