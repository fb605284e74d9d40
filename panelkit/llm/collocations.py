"""Mine phrases whose words occur together, by enumerating word n-grams in FM-indexes.

Documents are cut into shards of some hundred thousand words. A shard's index holds its distinct words, their counts and the
Burrows-Wheeler transform of its word ids. An n-gram is an interval of the index: extending it to the left splits it by
the words that precede it, and the interval of the same n-gram without its last word contains it, which gives the
extensions to the right. All intervals of one length are extended at once.

Counts are summed over the shards. Pairs are counted first, by 64-bit hashes. Only phrases made of frequent pairs can be
frequent, so these alone are spelt out and counted. Hashes only select phrases; the counts are those of the phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.hashing import ODD, mixed
from panelkit.llm.text import read_table
from panelkit.session import checkpoint_table

# Phrases do not go beyond these marks; a tab separates words like a blank.
MARKS = b".,;:!?\n\v\f\r"
TO_BOUNDARY = bytes.maketrans(MARKS + b"\t", b"\n" * len(MARKS) + b" ")
# A byte that no UTF-8 text contains stands for a boundary between pieces.
BOUNDARY = b"\xff"
SHARD_WORDS = 500_000
# Bits of the filter for frequent pairs (as a power of two: 16 MB), and rows sent on at a time.
FILTER_BITS = 27
OUTPUT_ROWS = 1 << 16
MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
SCORE_SCALE = 2_000_000
# The transform is stored as compressed little-endian 32-bit ids.
CODEC = "zstd"
INDEX_SCHEMA = "language string, words array<string>, counts array<int>, bwt binary"


def split_words(text: str) -> list[bytes]:
    """Lower-case (A to Z) words of a text, with ``BOUNDARY`` after every piece."""
    marked = text.encode().lower().translate(TO_BOUNDARY) + b"\n"
    return marked.replace(b"\n", b" " + BOUNDARY + b" ").split()


def word_index(ids: np.ndarray, depth: int) -> np.ndarray:
    """Burrows-Wheeler transform of cyclic word ids whose suffixes are sorted by their first ``depth`` words at least."""
    rank, span = ids.astype(np.int64), 1
    while span < depth:
        # ranks of twice the length from pairs of ranks
        rank = np.unique(rank * (rank.max() + 1) + np.roll(rank, -span), return_inverse=True)[1]
        span *= 2
    return np.roll(ids, 1)[np.argsort(rank, kind="stable")]


class Intervals:
    """All n-grams of one length in a shard, from pairs on; ``extend`` goes on to those with one more word."""

    def __init__(self, bwt: np.ndarray):
        # row of the suffix that starts one word later, and the first word of every row's suffix
        self.later = np.argsort(bwt, kind="stable")
        self.first = bwt[self.later]
        self.group = self.first
        self.extend()

    def extend(self) -> None:
        """Split every interval by the preceding word; equal (word, interval) pairs are neighbours in the new order."""
        inner = self.group[self.later]
        new = np.concatenate([[True], (self.first[1:] != self.first[:-1]) | (inner[1:] != inner[:-1])])
        self.starts, self.group = np.flatnonzero(new), np.cumsum(new)
        self.counts = np.diff(np.append(self.starts, len(new)))

    def words(self, rows: np.ndarray, size: int) -> list[np.ndarray]:
        """Ids of the first ``size`` words of the suffixes in ``rows``."""
        found = []
        for _ in range(size):
            found.append(self.first[rows])
            rows = self.later[rows]
        return found


def index_shards(docs: DataFrame, language_col: str = "lang", text_col: str = "text", shard_words: int = SHARD_WORDS,
                 depth: int = MAX_WORDS) -> DataFrame:
    """One index per shard of about ``shard_words`` words of one language; the empty word stands for boundaries."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), 0

        def flushed() -> Iterator[pa.RecordBatch]:
            for language, parts in waiting.items():
                coded = pa.concat_arrays(parts).dictionary_encode()
                ids = coded.indices.to_numpy()
                words = pc.if_else(pc.equal(coded.dictionary, BOUNDARY), b"", coded.dictionary).cast(pa.string())
                yield pa.RecordBatch.from_pydict({
                    "language": pa.array([language], pa.string()),
                    "words": pa.ListArray.from_arrays([0, len(words)], words),
                    "counts": pa.ListArray.from_arrays([0, len(words)], pa.array(np.bincount(ids), pa.int32())),
                    "bwt": pa.array([pa.compress(word_index(ids, depth).astype("<i4"), CODEC, asbytes=True)], pa.binary())})
            waiting.clear()

        for batch in batches:
            for language, text in zip(*batch.columns):
                words = split_words(text.as_py())
                waiting[language.as_py()].append(pa.array(words, pa.binary()))
                size += len(words)
                if size >= shard_words:
                    yield from flushed()
                    size = 0
        yield from flushed()

    return docs.select(F.coalesce(F.col(language_col), F.lit("und")), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(build, INDEX_SCHEMA)


def _pairs(language: str, names: pa.Array, found: Intervals) -> tuple[np.ndarray, np.ndarray]:
    """Hash of language and words for every interval of pairs, and whether the pair lies within one piece of text."""
    seed, boundary = xxhash.xxh3_64_intdigest(language), pc.index(names, "").as_py()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, seed) for word in names.to_pylist()), np.uint64, len(names))
    left, right = found.words(found.starts, 2)
    return mixed(hashes[left] * np.uint64(ODD) + hashes[right]).view(np.int64), (left != boundary) & (right != boundary)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, Intervals]]:
    for batch in batches:
        for language, words, counts, bwt in zip(*batch.columns):
            ids = pa.decompress(bwt.as_buffer(), 4 * pc.sum(counts.values).as_py(), CODEC)
            yield language.as_py(), words.values, Intervals(np.frombuffer(ids, "<i4"))


def frequent_pairs(spark: SparkSession, index: DataFrame, min_count: int = MIN_COUNT) -> Broadcast:
    """Filter for the hashes of pairs that occur ``min_count`` times or more: a bit for each value of their last bits.

    It has a fixed size. The more frequent pairs there are, the more others pass it, which costs time only.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, names, found in _shards(batches):
            pairs, inside = _pairs(language, names, found)
            yield from pa.table({"pair": pairs[inside], "n": found.counts[inside]}).to_batches(max_chunksize=OUTPUT_ROWS)

    often = (index.mapInArrow(counted, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))
    # bitmap functions number bits from 1
    bit = F.col("pair").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    buckets = often.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    held = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in buckets.collect():
        size = len(row["bits"])
        held[(row["bucket"] - 1) * size:row["bucket"] * size] = np.frombuffer(row["bits"], np.uint8)
    return spark.sparkContext.broadcast(held)


def frequent_phrases(spark: SparkSession, index: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``language``, ``phrase``, ``size`` in words and count ``n`` of all phrases that occur ``min_count`` times or more."""
    often = frequent_pairs(spark, index, min_count)

    def spelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, names, found in _shards(batches):
            pairs, inside = _pairs(language, names, found)
            bits = pairs & (1 << FILTER_BITS) - 1
            # rows of the index whose suffix starts with sound pairs only, as far as the phrase goes
            sound = np.repeat(inside & (often.value[bits >> 3] >> (bits & 7) & 1 > 0), found.counts)
            for size in range(2, max_words + 1):
                kept = sound[found.starts]
                phrases = pc.binary_join_element_wise(*(names.take(pa.array(ids)) for ids in found.words(found.starts[kept], size)), " ")
                yield from pa.table({"language": pa.array([language] * len(phrases), pa.string()), "phrase": phrases,
                                     "size": np.full(len(phrases), size, np.int32), "n": found.counts[kept]}).to_batches(max_chunksize=OUTPUT_ROWS)
                if size < max_words:
                    found.extend()
                    sound = sound & sound[found.later]

    schema = "language string, phrase string, size int, n long"
    single = (index.select("language", F.explode(F.arrays_zip("words", "counts")).alias("w")).filter("w.words <> ''")
              .select("language", F.col("w.words").alias("phrase"), F.lit(1).alias("size"), F.col("w.counts").cast("long").alias("n")))
    return (index.mapInArrow(spelt, schema).union(single).groupBy("language", "phrase", "size")
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score phrases of two words or more by their weakest cut into two parts.

    ``phrases`` holds every part of its phrases as well. A phrase of count ``a`` cut into parts of counts ``l`` and ``r``
    scores ``2,000,000 * a / (l + r)``, rounded down; the lowest cut counts, the first one on ties. ``within`` is the
    highest count of a longer phrase that contains it, ``left_extensions`` and ``right_extensions`` are the numbers of
    phrases with one more word on that side.
    """
    counts = phrases.select("language", "phrase", "n")
    long = phrases.filter("size > 1").withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = (long.select("language", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("language", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size")).alias("right"))
            .join(counts.select("language", F.col("phrase").alias("left"), F.col("n").alias("l")), ["language", "left"])
            .join(counts.select("language", F.col("phrase").alias("right"), F.col("n").alias("r")), ["language", "right"])
            # the product may exceed 64 bits
            .withColumn("score", F.expr(f"(cast(a as decimal(28, 0)) * {SCORE_SCALE}) div cast(l + r as decimal(28, 0))")))
    scored = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    starts = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1))
    parts = (long.filter("size > 2").select("language", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size"))
             .select("*", starts.alias("start")).select("language", joined(F.col("start"), F.col("part_size")).alias("phrase"), "a", "start",
                                                        (F.col("part_size") == F.col("size") - 1).alias("next"))
             .groupBy("language", "phrase").agg(F.max("a").alias("within"), F.count_if(F.col("next") & (F.col("start") == 2)).alias("left_extensions"),
                                                F.count_if(F.col("next") & (F.col("start") == 1)).alias("right_extensions")))
    return (scored.join(parts, ["language", "phrase"], "left")
            .select("language", "phrase", "a", "cut.l", "cut.r", "cut.score", F.coalesce("within", F.lit(0)).alias("within"),
                    F.coalesce("left_extensions", F.lit(0)).alias("left_extensions"), F.coalesce("right_extensions", F.lit(0)).alias("right_extensions")))


def mine_collocations(spark: SparkSession, docs: DataFrame, language_col: str = "lang", text_col: str = "text", max_words: int = MAX_WORDS,
                      min_count: int = MIN_COUNT, top: int = TOP, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``top`` collocations of every language, ranked by score, count and phrase (by bytes).

    Phrases of which 80 % lie in one longer phrase are left out. ``n`` counts all words of the language. Null texts are
    empty, a null language is ``und``, repeated rows count each time, and an empty table gives an empty result.
    """
    index = checkpoint_table(index_shards(docs, language_col, text_col, shard_words, max_words), spark, "word-index")
    phrases = checkpoint_table(frequent_phrases(spark, index, max_words, min_count), spark, "phrases")
    totals = (index.select("language", F.aggregate(F.zip_with("words", "counts", lambda w, n: F.when(w == "", 0).otherwise(n)), F.lit(0).cast("long"),
                                                   lambda total, n: total + n).alias("n")).groupBy("language").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(phrases).filter(F.col("within") * 100 < F.col("a") * 80).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= top).join(F.broadcast(totals), "language"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 collocations of two to four words in each language of the documents."""
    found = mine_collocations(spark, read_table(spark, tables_dir, "documents"))
    return found.select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score",
                        "left_extensions", "right_extensions")
