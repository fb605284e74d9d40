"""Render logged conversations as chat texts, keeping only the longest snapshot of each.

Chat logs often store a conversation again after every turn. A rolling hash over each conversation's turns identifies
all of its prefixes; a conversation whose full hash is a proper prefix of another one is an earlier snapshot and is
removed by an anti-join before anything is rendered. Of equal conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.text import read_table
from panelkit.session import checkpoint_table

TURN_TEMPLATE = ("<|im_start|>", "\n", "<|im_end|>\n")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` (from 1) and the hash of all turns up to it (``h1``, ``h2``: 128 bits).

    A turn's own hash covers its position, role and text; the rolling hash combines them with exclusive or, so that it
    is a running aggregate that keeps no turns in memory.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    # nulls are hashed as values of their own: xxhash64 alone skips them
    parts = ("position", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    return (turns.withColumn("position", F.row_number().over(order))
            .withColumn("h1", F.bit_xor(F.xxhash64(F.lit(1), *parts)).over(upto))
            .withColumn("h2", F.bit_xor(F.xxhash64(F.lit(2), *parts)).over(upto)))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """Conversations that are no proper prefix of another: ``conv_id``, ``n_turns`` and ``n_logged`` (equal ones).

    Equal conversations keep the smallest ``conv_id``.
    """
    last = hashed.groupBy("conv_id").agg(F.max(F.struct("position", "h1", "h2")).alias("end"))
    whole = (last.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
             .select("conv_id", "n_logged", F.col("end.position").alias("n_turns"), F.col("end.h1").alias("h1"), F.col("end.h2").alias("h2")))
    # a prefix is proper where the same conversation goes on
    follows = F.lead("position").over(Window.partitionBy("conv_id").orderBy("position")).isNotNull()
    prefixes = hashed.withColumn("goes_on", follows).filter("goes_on").select(F.col("position").alias("n_turns"), "h1", "h2").distinct()
    return whole.join(prefixes, ["n_turns", "h1", "h2"], "left_anti").select("conv_id", "n_turns", "n_logged")


def rendered_turn(role: str | Column, text: str | Column, template: tuple[str, str, str] = TURN_TEMPLATE) -> Column:
    """One turn as chat text; a null role is written as ``user``, null text as empty."""
    role = F.col(role) if isinstance(role, str) else role
    text = F.col(text) if isinstance(text, str) else text
    start, middle, end = map(F.lit, template)
    return F.concat(start, F.coalesce(role, F.lit("user")), middle, F.coalesce(text, F.lit("")), end)


def chat_texts(spark: SparkSession, df: DataFrame, template: tuple[str, str, str] = TURN_TEMPLATE) -> DataFrame:
    """One row per kept conversation: ``conv_id``, ``n_turns``, ``n_logged`` and the rendered ``text``.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Exactly repeated rows count once.
    Turns with equal numbers are ordered by role, then text; a null turn number comes last. Rows without ``conv_id``
    belong to no conversation and are left out. An empty table gives an empty result.
    """
    turns = df.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull()).distinct()
    hashed = prefix_hashes(turns)
    # the hashes are read three times; they are written without the texts
    marks = checkpoint_table(hashed.select("conv_id", "position", "h1", "h2"), spark, "conversations")
    kept = maximal_conversations(marks)
    lines = hashed.select("conv_id", F.struct("position", rendered_turn("role", "text", template).alias("line")).alias("turn_line"))
    # a conversation becomes one text here, so its turns meet in one row
    return (lines.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_logged")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("turn_line")), lambda t: t["line"]), "").alias("text")))


def chat_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat texts of all maximal conversations."""
    return chat_texts(spark, read_table(spark, tables_dir, "conversations"))
