"""Prepare a corpus for training: from raw documents to packed token sequences.

Five stages run one after another. Each takes the documents that the stage before it kept and returns a table with the
same columns; the last one returns packed pieces. Between stages the table is written to the cluster's shared folder,
so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import language, mixing, packing, repeats, similarity
from panelkit.session import checkpoint_table

# Texts whose language is less certain than this are rejected.
LANGUAGE_SCORE = 0.5
# Shortest repeated string that is removed, in bytes: about 45 words.
REPEAT_BYTES = 250


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing language is filled in."""
    model = language.train_language_model(docs)
    return (language.identify_languages(spark, docs, model)
            .filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return similarity.one_of_each_group(spark, docs, words=5, percent=80)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that occur more than once; documents of which nothing is left go."""
    return (repeats.remove_repeats(spark, docs, REPEAT_BYTES).withColumn("text", repeats.as_text("kept"))
            .filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources have their target shares of all words."""
    return (mixing.taken_texts(docs, mixing.mix_sources(spark, docs))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024."""
    return packing.packed_digests(docs)


STAGES = [("language", identified), ("near duplicates", distinct_documents), ("repeated passages", without_repeats),
          ("source mixture", mixed), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, tables_dir), spark, f"pipeline-{name.replace(' ', '-')}")
    return docs
