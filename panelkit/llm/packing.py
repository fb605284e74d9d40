"""Pack tokenized examples into sequences of fixed length by vector bin packing.

A sequence is a bin with three limits at once: tokens, segments (pieces of examples) and tokens that bear loss. It is
filled greedily with the waiting example whose demands have the largest dot product with the room left, both as
fractions of the limits, so that examples go where their shape fits. What then remains free is filled by cutting an
example, where that is allowed.

Every task packs the examples of its own partition with a bounded pool, so there is no shuffle and only the last
sequence of a partition is left partly filled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelkit.llm.text import read_table

MAX_TOKENS = 1024
MAX_SEGMENTS = 256
MAX_LOSS_TOKENS = 1024
END_ID = 0
# Examples waiting to be packed in one task, and pieces sent on at a time.
POOL = 512
OUTPUT_PIECES = 2048
PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def token_encoder(tokenizer_file: str) -> Callable[[str], list[int]]:
    """Encoder for a byte-level BPE tokenizer file; ids equal those of the tokenizers library.

    Its vocabulary runs in tiktoken, which is several times faster. Texts that contain one of the file's special tokens
    are left to the tokenizers library.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    special = [t["content"] for t in spec["added_tokens"]]
    # printable bytes stand for themselves in the vocabulary, the others for the characters from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(tokenizer_file)

    def encode(text: str) -> list[int]:
        if any(token in text for token in special):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


class _Pool:
    """Examples of one task that wait for a sequence: rows of (example, start, end), with ids and prompt lengths."""

    def __init__(self, limits: tuple[int, int, int], cut: bool):
        self.limits, self.cut = np.array(limits, dtype=float), cut
        self.waiting: list[tuple[tuple, int, int]] = []
        self.needs = np.zeros((POOL + 1, 3))

    def add(self, example: tuple, start: int, end: int) -> None:
        self.needs[len(self.waiting)] = (end - start, 1, _loss(example, start, end))
        self.waiting.append((example, start, end))

    def take(self, i: int) -> tuple[tuple, int, int]:
        found, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i] = last
            self.needs[i] = self.needs[len(self.waiting)]
        return found

    def sequence(self) -> list[tuple[tuple, int, int]]:
        """Fill one sequence from the pool."""
        room, placed = self.limits.copy(), []
        while self.waiting and room[0] and room[1]:
            needs = self.needs[: len(self.waiting)]
            scores = (needs / self.limits) @ (room / self.limits)
            scores[(needs > room).any(axis=1)] = -1
            best = int(scores.argmax())
            if scores[best] < 0:
                if not self.cut and placed:
                    break
                # nothing fits whole: the example with the most tokens gives what the room takes
                best = int(needs[:, 0].argmax())
                example, start, end = self.take(best)
                middle = start + int(min(room[0], max(0, example[2] - start) + room[2]))
                if middle < end:
                    self.add(example, middle, end)
                if middle == start:
                    break
                end = middle
            else:
                example, start, end = self.take(best)
            placed.append((example, start, end))
            room -= (end - start, 1, _loss(example, start, end))
        return placed


def _loss(example: tuple, start: int, end: int) -> int:
    return max(0, end - max(start, example[2]))


def pack_examples(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
                  max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss_tokens: int = MAX_LOSS_TOKENS,
                  cut: bool = True) -> DataFrame:
    """One row per piece of an example: its id, ``start`` and ``length`` in the example, token ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``loss_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    An example is its prompt, if ``prompt_col`` is given, then its text, then one end id. Prompt tokens bear no loss.
    With ``cut=False`` only examples that exceed a limit by themselves are cut. Null text counts as empty, so every row
    has at least its end id. Null and repeated ids are examples of their own; an empty table gives an empty result.
    """
    limits = (max_tokens, max_segments, max_loss_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pool, rows = token_encoder(tokenizer_file), _Pool(limits, cut), []
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33

        def emit(pieces: list[tuple[tuple, int, int]]) -> None:
            nonlocal number
            offset = 0
            for example, start, end in pieces:
                rows.append((example[0], start, end - start, example[1][start:end].tobytes(), len(example[1]), _loss(example, start, end), number, offset))
                offset += end - start
            number += 1

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            return batch

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("id", batch.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                                          ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for key, prompt, text in zip(*batch.columns):
                before = encode(prompt.as_py() or "")
                example = (key.as_py(), np.array([*before, *encode(text.as_py() or ""), END_ID], dtype="<u4"), len(before))
                start, size = 0, len(example[1])
                # whole sequences need no choice
                while size - start >= max_tokens and _loss(example, start, start + max_tokens) <= max_loss_tokens:
                    emit([(example, start, start + max_tokens)])
                    start += max_tokens
                if start < size:
                    pool.add(example, start, size)
                while len(pool.waiting) >= POOL:
                    emit(pool.sequence())
                if len(rows) >= OUTPUT_PIECES:
                    yield flushed()
        while pool.waiting:
            emit(pool.sequence())
        if rows:
            yield flushed()

    key = df.schema[id_col].dataType.simpleString()
    prompt = F.col(prompt_col) if prompt_col else F.lit("")
    return (df.select(F.col(id_col).alias("id"), prompt.cast("string").alias("prompt"), F.col(text_col).alias("text"))
            .mapInArrow(pack, f"id {key}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    return packed_digests(read_table(spark, tables_dir, "documents"))


def packed_digests(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the byte-level tokenizer in the folder TOKENIZER_DIR; token ids appear as checksums."""
    return (pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
