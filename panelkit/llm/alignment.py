"""Align the tokens of two tokenizers over a corpus.

Equal texts have equal tokens. Documents are therefore shuffled by their full text first; each distinct text is tokenized
and aligned once, and what it adds to counts over the corpus is weighted by its number of copies. The results are joined
back to the documents.

Two tokens are linked when they end at the same byte. One of them is then a suffix of the other, so the number of
different pairs is bounded by the vocabularies, not by the corpus: at most the summed lengths of all tokens. Their
counts can be broadcast.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelkit.llm.packing import SPLIT_PATTERN
from panelkit.llm.text import read_table
from panelkit.session import checkpoint_table

ALIGNED_SCHEMA = "text_key string, copies long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
# Pairs are numbered a * PAIR_BASE + b.
PAIR_BASE = 1 << 20
# Characters of group texts sent on at a time.
OUTPUT_CHARS = 1 << 22


class Tokenizers:
    """Byte-level BPE (A), which sees a blank before the text, and pieces with byte fallback (B), which add it."""

    def __init__(self, rank_file: str, piece_file: str):
        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        # no special tokens: their strings are ordinary text
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        pieces = range(self.b.vocab_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
                        for i in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # an id within a group, at the start of a group, and at the start of its second part
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.marked = [f"{mark}{i}" for mark in ",;|" for i in range(self.size)]

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of tokens and groups, the groups as text, the distinct linked pairs and how often each is linked.

        A text that one of the tokenizers does not reproduce byte for byte has no tokens.
        """
        whole, a, b = (" " + text).encode(), self.a.encode_ordinary(" " + text), self.b.encode(text)
        if not text or b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        a, b, ends = np.array(a), np.array(b), np.zeros((2, len(whole) + 1), bool)
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        ends[0, a_ends] = ends[1, b_ends] = True
        a_last, b_last = ends[1, a_ends], ends[0, b_ends]
        pairs, times = np.unique(a[a_last] * PAIR_BASE + b[b_last], return_counts=True)
        return len(a), len(b), int(a_last.sum()), self.spelt(a, b, a_last, b_last), pairs, times

    def spelt(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2,b3``; ``a_last`` and ``b_last`` mark the last token of each group."""
        a_first, b_first = np.roll(a_last, 1), np.roll(b_last, 1)
        # tokens of the other tokenizer that come before: those of earlier groups, for B also those of its own
        before_a = np.append(0, np.flatnonzero(b_last) + 1)[np.cumsum(a_first) - 1]
        before_b = (np.flatnonzero(a_last) + 1)[np.cumsum(b_first) - 1]
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + before_a] = a + self.size * a_first
        codes[np.arange(len(b)) + before_b] = b + 2 * self.size * b_first
        return "".join(map(self.marked.__getitem__, codes.tolist()))[1:]


@lru_cache(maxsize=2)
def load_tokenizers(rank_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(rank_file, piece_file)


def text_key(text_col: str = "text"):
    return F.sha2(F.col(text_col).cast("binary"), 256)


def align_texts(docs: DataFrame, rank_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``text_key``, its number of ``copies`` and its alignment (see ``Tokenizers.align``).

    Null texts are left out.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, names, rows, size = load_tokenizers(rank_file, piece_file), [f.split()[0] for f in ALIGNED_SCHEMA.split(", ")], [], 0
        types = [pa.string(), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        flushed = lambda: pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
        for batch in batches:
            for key, copies, text in zip(*batch.columns):
                rows.append((key.as_py(), copies.as_py(), *tokenizers.align(text.as_py())))
                size += len(rows[-1][5]) + 1000
                if size > OUTPUT_CHARS:
                    yield flushed()
                    rows, size = [], 0
        if rows:
            yield flushed()

    texts = docs.select(F.col(text_col).alias("text")).filter("text IS NOT NULL").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(text_key().alias("text_key"), "copies", "text").mapInArrow(align, ALIGNED_SCHEMA)


def _links(aligned: DataFrame) -> DataFrame:
    return (aligned.select("text_key", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("text_key", "copies", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a_id``, ``b_id``, ``pair``, the number ``n`` of links that hold the pair in all documents, and whether it is the ``best`` of its B token."""
    counts = _links(aligned).groupBy("pair").agg(F.sum(F.col("times") * F.col("copies")).alias("n")).withColumn("b_id", F.col("pair") % PAIR_BASE)
    best = counts.groupBy("b_id").agg(F.max("n").alias("most"))
    return (counts.join(F.broadcast(best), "b_id")
            .select(F.floor(F.col("pair") / PAIR_BASE).alias("a_id"), "b_id", "pair", "n", (F.col("n") == F.col("most")).alias("best")))


def document_alignments(spark: SparkSession, docs: DataFrame, aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the columns of ``aligned`` but for its pairs, and sums over its links.

    ``n_links`` counts them, ``n_best`` those whose pair is the best of its B token, and ``count_sum`` adds up the counts of
    their pairs. Documents without tokens have null in all columns of ``aligned`` and 0 in the sums. Repeated ids stay as they are.
    """
    times = F.col("times")
    sums = (_links(aligned).join(F.broadcast(counts.select("pair", "n", "best")), "pair").groupBy("text_key")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("n")).alias("count_sum")))
    measured = aligned.drop("copies", "pairs", "times").join(sums, "text_key")
    return (docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key")).join(measured, "text_key", "left")
            .fillna(0, ["n_links", "n_best", "count_sum"]).drop("text_key"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer in the folder TOKENIZER_DIR agree on every document.

    Groups of tokens that cover the same bytes appear as a digest, empty for documents without tokens.
    """
    docs, folder = read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"]
    found = align_texts(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = checkpoint_table(found.withColumn("groups_sha256", F.sha2("groups", 256)).drop("groups"), spark, "alignments")
    counts = checkpoint_table(pair_counts(aligned), spark, "token-pairs")
    return (document_alignments(spark, docs, aligned, counts).fillna(0, ["n_a", "n_b", "n_groups"]).fillna("", ["groups_sha256"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
