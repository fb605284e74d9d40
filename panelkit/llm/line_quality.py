"""Clean documents line by line and reject those that lose too much of their text.

Each line is judged by itself: does it end like a sentence without piled-up marks, is it navigation, is it boilerplate?
Failing lines are removed, and a document that loses more than a set share of its text goes altogether.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.text import read_table

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_SHARE = 0.3
REPEAT_WINDOW = 8
MAX_LOST_SHARE = 0.5

# Marks that can end a sentence, closing quotes and brackets included.
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?:;…。！？\"')]”’»")
# Separators between the entries of a menu.
MENU_MARKS = tuple(mark.encode() for mark in ("|", "»", "•", " > ", " / "))
MENU_SHARE = 0.15
# The same mark twice or more in a row, full stops excepted.
PILED_MARKS = re.compile(rb"([!?#*$%&|<>=~^_+@,;:-])\1+")
PILED_SHARE = 0.2
BOILERPLATE = re.compile(rb"all rights reserved|licensed under|released under the|cookie|privacy policy|terms of (?:use|service)|javascript"
                         rb"|lorem ipsum|sign up|log in|click here|subscribe to", re.IGNORECASE)

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_chars")


def line_fault(line: bytes) -> str | None:
    """Which rule a non-blank line breaks: ``punctuation``, ``navigation`` or ``boilerplate``; None if it is sound."""
    line = line.strip(SPACE)
    words = line.count(b" ") + 1
    if sum(map(line.count, MENU_MARKS)) > MENU_SHARE * words:
        return "navigation"
    if BOILERPLATE.search(line):
        return "boilerplate"
    # a sentence that ends within the line is enough: names, numbers or addresses may follow it
    if not line.endswith(SENTENCE_ENDS) and b". " not in line or PILED_MARKS.search(line) and len(PILED_MARKS.findall(line)) > PILED_SHARE * words:
        return "punctuation"
    return None


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Number of words inside windows of ``window`` words that occur twice or more, first occurrences included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = codes[:n].copy()
    for i in range(1, window):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    ordered = np.sort(sums)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(sums, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def clean_lines(text: bytes) -> tuple[list[bytes], tuple[int, ...]]:
    """The sound lines of a text, blank ones included, and its figures in the order of ``STATS``."""
    words, kept, seen, repeats, lost = text.split(), [], set(), 0, 0
    for line in text.split(b"\n"):
        if line.strip(SPACE):
            repeats += line in seen
            seen.add(line)
            if line_fault(line):
                lost += len(line)
                continue
        kept.append(line)
    chars = sum(map(len, words))
    if not text.isascii():
        chars = len(b"".join(words).decode("utf-8", "replace"))
    return kept, (len(words), chars, sum(text.count(SYMBOLS[i : i + 1]) for i in range(len(SYMBOLS))), repeats, repeated_words(words), lost)


def filter_by_lines(df: DataFrame, text_col: str = "text", with_text: bool = True, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Add word and line figures, ``base_failed`` and ``kept`` to every row, and remove unsound lines from its text.

    ``base_failed`` marks texts of under 20 words and texts with over 30 % of their words in repeated windows; ``kept``
    is false for those and for texts that lose over ``max_lost_share`` of their bytes. Null text has no words and stays
    null. Columns of ``df`` with the names of added columns are replaced. With ``with_text=False`` texts stay unread by
    later steps and are left out.
    """
    added = (*STATS, "base_failed", "kept")
    df = df.drop(*set(added) - {text_col})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            figures, cleaned = np.zeros((len(texts), len(STATS)), np.int64), []
            size = np.ones(len(texts))
            for i, text in enumerate(texts.cast(pa.binary())):
                if (raw := text.as_py()) is None:
                    cleaned.append(None)
                    continue
                lines, figures[i] = clean_lines(raw)
                size[i] = max(1, len(raw))
                if with_text:
                    cleaned.append(b"\n".join(lines))
            n_words, repeated, lost = figures[:, 0], figures[:, 4], figures[:, 5]
            failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED_SHARE * n_words)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns.pop(text_col)
            if with_text:
                columns[text_col] = pa.array(cleaned, pa.binary()).cast(pa.string())
            columns |= {name: pa.array(figures[:, i]) for i, name in enumerate(STATS)}
            yield pa.RecordBatch.from_pydict(columns | {"base_failed": pa.array(failed), "kept": pa.array(~failed & (lost <= max_lost_share * size))})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != text_col] + [f"`{text_col}` string"] * with_text
    return df.mapInArrow(judge, ", ".join([*fields, *(f"{name} long" for name in STATS), "base_failed boolean", "kept boolean"]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line figures of every document and whether it is kept."""
    return (filter_by_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), with_text=False)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
