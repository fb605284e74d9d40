"""Mix sources of text to target weights by drawing fixed-length word blocks.

The words of each source form one stream that is cut into blocks of equal length. A source is drawn as often as its
target asks for, and every draw picks an output shard by a seeded hash, so that the counts of a source over the shards
are multinomial while its total stays within a block of its target. The draws of a source are numbered, and each number
is mapped to a block through a pseudorandom permutation of the source's block indexes, a new one for every pass over the
source. A source therefore repeats a block only after it has used all others. Joining the drawn indexes with the blocks
gives the words taken from each document.

Everything is DataFrame expressions; no step gathers a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.text import read_table, word_count
from panelkit.session import checkpoint_table

# Weights given to the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
OUTPUT_SHARDS = 64
# Each source's documents are spread over this many ranges for their running totals.
STREAM_RANGES = 4096
# Draws that one row expands to.
DRAW_CHUNK = 1 << 16
# Rounds of the index permutation.
ROUNDS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total size among the sources by weight; no target exceeds ``max_repeats`` times its source.

    ``sizes`` has one row per source (``source``, ``source_size``). What a capped source cannot take goes to the others
    by weight, until none is above its cap. With sources ordered by cap per unit of weight, the capped ones come first,
    so one pass of running totals finds the final level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", "source_no")
    before, rest = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    number = (F.row_number().over(by_name) - 1).cast("long")
    return (sizes.withColumn("source_no", number)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")).cast("double"))
            .withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("cap_level", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
            # the first source whose cap is above the level fixes the level of all that follow
            .withColumn("level", F.min(F.when(F.col("cap_level") >= F.col("level"), F.struct("cap_level", "source_no", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.when(F.col("total") == 0, F.lit(0.0))
                        .otherwise(F.least(F.col("cap"), F.coalesce(F.col("level"), F.col("cap_level")) * F.col("weight"))))
            .select("source_no", "source", "source_size", "target"))


def permuted(index: Column, size: Column, *keys: Column, seed: int = 0) -> Column:
    """Place of ``index`` (0 to ``size`` - 1) in a pseudorandom permutation, one for each value of ``keys``.

    Each round sends the numbers below the largest power of two through two steps of a Feistel network, which map them
    one to one, and turns all numbers so that the rest takes part in the next round.
    """
    bits = F.floor(F.log2(size.cast("double") + 0.5))
    low_size, high_size = (F.pow(F.lit(2.0), half(bits / 2)).cast("long") for half in (F.floor, F.ceil))
    block = low_size * high_size

    def one_round(x: Column, number: Column) -> Column:
        high_mixed = x.bitwiseXOR(F.pmod(F.xxhash64(x % low_size, number, *keys, F.lit(seed)), high_size) * low_size)
        both_mixed = high_mixed.bitwiseXOR(F.pmod(F.xxhash64(F.floor(high_mixed / low_size), number, *keys, F.lit(seed + 1)), low_size))
        return (F.when(x < block, both_mixed).otherwise(x) + size - block) % size

    # a fold keeps the expression as small as one round
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index, one_round)


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS,
                max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """One row per drawn block: ``shard``, ``source_no``, ``draw`` (number within the source) and ``block``."""
    n = F.col("n_blocks")
    draws = (targets.filter(F.col("source_size") > 0)
             .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
             .withColumn("n_draws", F.least(F.round(F.col("target") / F.col("source_size") * n).cast("long"), n * max_repeats))
             .filter("n_draws > 0")
             .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_draws") - 1, F.lit(DRAW_CHUNK).cast("long"))))
             # there are few sources but many draws; the given number keeps the short list of chunks spread over the tasks
             .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "first", "source_no")
             .withColumn("draw", F.explode(F.sequence(F.col("first"), F.least(F.col("first") + DRAW_CHUNK, F.col("n_draws")) - 1))))
    block = permuted(F.col("draw") % n, n, F.col("source_no"), F.expr("draw div n_blocks"), seed=seed)
    return draws.select(F.pmod(F.xxhash64("source_no", "draw", F.lit(seed - 1)), F.lit(shards)).cast("int").alias("shard"), "source_no", "draw",
                        block.alias("block"))


def mix_sources(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = SOURCE_WEIGHTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per input row: id, ``row_key``, source, ``size`` in words, ``source_size``, ``target``, ``taken`` words
    and ``passes``.

    ``passes`` lists the runs of words taken from the document: structs of ``first`` word (from 0), ``words``, ``copies``
    and ``shards`` (the output shard of each copy). ``row_key`` is a hash of id, source and text, by which :func:`taken_texts` finds the text.

    Null source: a source of its own, last in order. Null or blank text: size 0, nothing taken. Repeated rows and ids
    each count as documents of their own. An empty table gives an empty result.
    """
    sized = df.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                      F.xxhash64(F.col(id_col), F.col(source_col), F.col(text_col)).alias("row_key"))
    # counted once; the written rows also give each a fixed number
    sized = checkpoint_table(sized.withColumn("row_no", F.monotonically_increasing_id()), spark, "mixing")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    copies = draw_blocks(targets, block_words).groupBy("source_no", "block").agg(F.count("*").alias("copies"), F.sort_array(F.collect_list("shard")).alias("shards"))

    named = targets.withColumnRenamed("source", "target_source")
    docs = (sized.join(named, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
            .withColumn("range_no", F.pmod(F.xxhash64("row_key"), F.lit(STREAM_RANGES))))
    in_source = Window.partitionBy("source_no").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (docs.groupBy("source_no", "range_no").agg(F.sum("size").alias("range_size"))
              .select("source_no", "range_no", F.coalesce(F.sum("range_size").over(in_source), F.lit(0)).alias("range_start")))
    in_range = Window.partitionBy("source_no", "range_no").orderBy("row_key", "row_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = (docs.withColumn("start", F.sum("size").over(in_range) - F.col("size"))
              .join(ranges, ["source_no", "range_no"]).withColumn("start", F.col("start") + F.col("range_start")))

    first_block, last_block = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    from_word = F.greatest(F.col("start"), F.col("block") * block_words)
    to_word = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    runs = (placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first_block, last_block))))
            # the size of generated rows is underestimated; they grow with the corpus and are never broadcast
            .join(copies.hint("merge"), ["source_no", "block"], "left")
            .withColumn("run", F.when(F.col("copies") > 0, F.struct(
                (from_word - F.col("start")).alias("first"), (to_word - from_word).alias("words"), F.col("copies").alias("copies"), "shards"))))
    keys = ["row_no", "doc_id", "row_key", "source", "size", "source_size", "target"]
    return (runs.groupBy(*keys).agg(F.coalesce(F.sum(F.col("run.words") * F.col("run.copies")), F.lit(0)).alias("taken"),
                                    F.array_sort(F.collect_list("run")).alias("passes"))
            .drop("row_no"))


def taken_texts(df: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixture as texts: the rows of ``df``, each once per pass over it, with the words that the pass takes.

    A pass that takes every word keeps the text as it is; otherwise the taken words are joined by blanks.
    """
    key = F.xxhash64(F.col(id_col), F.col(source_col), F.col(text_col))
    # rows with one key are exact repeats, and each has its own row in the mixture
    texts = df.withColumn("__key", key).dropDuplicates(["__key"])
    picks = mixed.filter(F.col("taken") > 0).select(F.col("row_key").alias("__key"), F.col("size").alias("__size"), F.col("passes").alias("__runs"))
    most = F.array_max(F.transform("__runs", lambda r: r["copies"]))
    return (picks.join(texts, "__key")
            .withColumn("__pass", F.explode(F.sequence(F.lit(1).cast("long"), most)))
            .withColumn("__runs", F.expr("filter(__runs, r -> r.copies >= __pass)"))
            .withColumn("__words", F.expr("aggregate(__runs, 0L, (n, r) -> n + r.words)"))
            .withColumn(text_col, F.when(F.col("__words") == F.col("__size"), F.col(text_col)).otherwise(F.expr(
                f"""array_join(flatten(transform(array(regexp_extract_all(`{text_col}`, '[^\\\\x20\\\\x09-\\\\x0D]+', 0)),
                    w -> flatten(transform(__runs, r -> slice(w, int(r.first) + 1, int(r.words)))))), ' ')""")))
            .select(*df.columns))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mixture takes from every document."""
    return (mix_sources(spark, read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
