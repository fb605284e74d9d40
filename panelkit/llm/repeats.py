"""Remove long byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a corpus would move each byte hundreds of times, so suffixes that cannot repeat are ruled out
first. Every window of ``length`` bytes is assigned to its anchor, the substring of half that length with the smallest
hash in it (the first of them, if there are several). Equal windows have equal anchors at equal places. The windows of
one text with a common anchor form a run; only hashes of runs are shuffled:

* an anchor that occurs once has no repeated windows;
* runs that are equal as a whole consist of repeated windows;
* the other runs of an anchor are fetched as bytes, and their suffixes are sorted.

The runs of one anchor are sorted in one task. Where a passage is so common that they would not fit, they are cut into
runs of a single window: those are either equal as a whole or have nothing in common, so that hashes decide, and they
spread over all tasks.

The sort is deep-shallow: a multikey quicksort, eight bytes at a time, orders suffixes to a shallow depth; groups that
are still tied have long common prefixes and are ordered by a blind trie, which compares a suffix in full only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.hashing import mixed, powers_for
from panelkit.llm.text import read_table
from panelkit.session import checkpoint_table, sized_broadcast

LENGTH = 400
# Length of an anchor as a share of the strings'.
ANCHOR_SHARE = 0.5
# Depth in bytes at which the quicksort hands over to blind tries.
SHALLOW = 32
# Bytes of runs sorted together; anchors with more are crowded.
BATCH_BYTES = 4 << 20
RUN_SCHEMA = "text_key long, first int, last int, anchor long, content long, known boolean"


def anchored_runs(raw: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: first and last window start, hash of the anchor and hash of the run."""
    anchor = max(1, int(length * ANCHOR_SHARE))
    up, down = powers_for(len(raw))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)])
    hashes = mixed((sums[anchor:] - sums[:-anchor]) * down[: len(raw) - anchor + 1])
    # smallest hash in each window, ties to the left: minima of blocks, from the left and from the right
    width, n = length - anchor + 1, len(hashes)
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = np.concatenate([keys, np.full(-n % width, ~np.uint64(0))]).reshape(-1, width)
    forward, backward = np.minimum.accumulate(blocks, axis=1).ravel(), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    places = (np.minimum(backward[: n - width + 1], forward[width - 1 : n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    turns = np.flatnonzero(places[1:] != places[:-1]) + 1
    first, last = np.concatenate([[0], turns]), np.concatenate([turns, [len(places)]]) - 1
    shape = ((places[first] - first) << 32) + last - first
    return first, last, hashes[places[first]], mixed((sums[last + length] - sums[first]) * down[first]) ^ mixed(shape.astype(np.uint64))


def _spread_runs(key: int, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, ...]:
    """Columns of ``RUN_SCHEMA`` for the runs of one text.

    Runs that are equal within the text are known to be repeated. One of each goes on to be compared with other texts;
    besides, they are reported as spans under keys of their own, so that a text of one repeated phrase does not send
    thousands of rows to one task.
    """
    known = np.zeros(len(first), bool)
    values, place, counts = np.unique(content, return_index=True, return_counts=True)
    if len(values) < len(content):
        again = np.isin(content, values[counts > 1])
        starts = np.flatnonzero(again & ~np.concatenate([[False], again[:-1]]))
        ends = np.flatnonzero(again & ~np.concatenate([again[1:], [False]]))
        own = mixed(first[starts].astype(np.uint64) + np.array([key], np.int64).view(np.uint64))
        known = np.repeat([False, True], [len(place), len(starts)])
        first, last = np.concatenate([first[place], first[starts]]), np.concatenate([last[place], last[ends]])
        anchor, content = np.concatenate([anchor[place], own]), np.concatenate([values, own])
    return np.full(len(first), key), first.astype(np.int32), last.astype(np.int32), anchor.view(np.int64), content.view(np.int64), known


def blind_trie_groups(buffer: bytes, suffixes: list[int], depth: int, length: int) -> list[list[int]]:
    """Suffixes that are equal over ``length`` bytes, in lexicographic order of the groups.

    All share their first ``depth`` bytes. An inner node is (depth, children by byte) and skips bytes that all below it
    share; a suffix finds a leaf by its branching bytes alone, and one comparison with that leaf shows where it belongs.
    """
    root: list = [buffer[suffixes[0] : suffixes[0] + length], [suffixes[0]]]
    for suffix in suffixes[1:]:
        text, node = buffer[suffix : suffix + length], root
        while isinstance(node[1], dict):
            # any leaf below serves for the comparison
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(suffix)
            continue
        differing = int.from_bytes(node[0], "big") ^ int.from_bytes(text, "big")
        at, other = length - (differing.bit_length() + 7) // 8, node[0]
        node = root
        while isinstance(node[1], dict) and node[0] < at:
            node = node[1][text[node[0]]]
        if isinstance(node[1], dict) and node[0] == at:
            node[1][text[at]] = [text, [suffix]]
        else:
            # the node is split in place, so that its parent need not change
            node[:] = [at, {other[at]: node[:], text[at]: [text, [suffix]]}]
    groups, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node[1], dict):
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            groups.append(node[1])
    return groups


def repeated_suffixes(buffer: bytes, suffixes: np.ndarray, length: int, shallow: int = SHALLOW) -> np.ndarray:
    """Those of the ``suffixes`` (places in ``buffer``) whose first ``length`` bytes are also those of another one."""
    shallow = min(shallow, length) // 8 * 8
    raw = buffer + bytes(8)
    eights = np.ndarray((len(raw) - 7,), ">u8", raw, strides=(1,))
    tied = np.zeros(len(suffixes), np.int64)
    for depth in range(0, shallow, 8):
        # quicksort by the next eight bytes within groups tied so far; suffixes left alone are in place
        letters = eights[suffixes + depth].astype(np.uint64)
        order = np.lexsort((letters, tied)) if depth else np.argsort(letters)
        suffixes, letters, tied = suffixes[order], letters[order], tied[order]
        new = np.concatenate([[True], (letters[1:] != letters[:-1]) | (tied[1:] != tied[:-1]), [True]])
        shared = ~(new[1:] & new[:-1])
        suffixes, tied = suffixes[shared], np.cumsum(new[:-1])[shared]
        if not len(suffixes):
            return suffixes
    edges = [0, *(np.flatnonzero(tied[1:] != tied[:-1]) + 1).tolist(), len(suffixes)]
    places, found = suffixes.tolist(), []
    for start, end in zip(edges, edges[1:]):
        if end - start > 1:
            for group in blind_trie_groups(buffer, places[start:end], shallow, length):
                if len(group) > 1:
                    found += group
    return np.array(found, np.int64)


def _text_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of all texts; within a task only the first of equal texts has any."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows: list[tuple[np.ndarray, ...]] = []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").cast(pa.binary())):
                raw = np.frombuffer(text.as_py() or b"", np.uint8)
                if len(raw) >= length and key not in seen:
                    seen.add(key)
                    rows.append(_spread_runs(key, *anchored_runs(raw, length)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["text_key", "first", "last", "anchor", "content", "known"])

    return docs.select("text_key", "text").mapInArrow(convert, RUN_SCHEMA)


def _marked_runs(runs: DataFrame) -> DataFrame:
    """Runs with a repeated anchor: ``whole`` if an equal run exists, ``sort`` if a different run must be compared.

    Runs are sorted by anchor and content, so that neighbours tell; of equal runs the outermost stand for all.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, started = None, False
        for batch in _with_end(batches):
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns] if batch is not None else None
            if held is None:
                if columns is None:
                    return
                # nothing stands before the first run: an entry that equals no other
                held = [np.concatenate([c[:1], c]) for c in columns]
            elif columns is not None:
                held = [np.concatenate(pair) for pair in zip(held, columns)]
            anchor, content = held[3], held[4]
            same = anchor[1:] == anchor[:-1]
            if not started:
                same[0], started = False, True
            equal = same & (content[1:] == content[:-1])
            last = columns is None
            if last:
                same, equal = np.append(same, False), np.append(equal, False)
            whole, sort = equal[:-1] | equal[1:], (same & ~equal)[:-1] | (same & ~equal)[1:]
            middle = [c[1:] if last else c[1:-1] for c in held]
            whole |= middle[5]
            use = whole | sort
            yield pa.RecordBatch.from_arrays([pa.array(c[use]) for c in (*middle[:4], whole, sort)], names=["text_key", "first", "last", "anchor", "whole", "sort"])
            held = [c[-2:] for c in held]

    return (runs.repartition("anchor").sortWithinPartitions("anchor", "content")
            .mapInArrow(compare, "text_key long, first int, last int, anchor long, whole boolean, sort boolean"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (batch for batch in batches if batch.num_rows)
    yield None


def _run_bytes(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the runs to sort; equal texts follow each other, and the first one serves for all."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for key, text, runs in zip(batch.column("text_key").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("runs")):
                if key != last:
                    raw, last = text.as_py(), key
                    rows += [(r["anchor"], key, r["first"], raw[r["first"] : r["last"] + length]) for r in runs.as_py()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                                 names=["anchor", "text_key", "first", "run"])

    return texts.mapInArrow(cut, "anchor long, text_key long, first int, run binary")


def _sorted_spans(runs: DataFrame, length: int) -> DataFrame:
    """Spans of repeated bytes found by sorting the suffixes of runs; runs of one anchor are sorted together."""
    def sort(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(run) for _, _, _, run in rows])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        windows = sizes - length + 1
        suffixes = np.arange(windows.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows)
        found = np.sort(repeated_suffixes(b"".join(run for _, _, _, run in rows), suffixes, length))
        # neighbouring suffixes of one run make one span
        owner = np.searchsorted(starts, found, "right") - 1
        new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1] + 1) | (owner[1:] != owner[:-1])])) if len(found) else np.zeros(0, np.int64)
        end = np.append(new[1:], len(found))[: len(new)] - 1
        run, keys, firsts = owner[new], np.array([r[1] for r in rows]), np.array([r[2] for r in rows], np.int64)
        shift = firsts[run] - starts[run]
        return pa.RecordBatch.from_arrays([pa.array(keys[run], pa.int64()), pa.array(found[new] + shift, pa.int64()), pa.array(found[end] + shift + length, pa.int64())],
                                          names=["text_key", "start", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > BATCH_BYTES and row[0] != rows[-1][0]:
                    yield sort(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield sort(rows)

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "text_key long, start long, end long")


def _crowded_anchors(runs: DataFrame, length: int) -> DataFrame:
    """Anchors with too many bytes of runs for one task."""
    size = F.sum(F.col("last") - F.col("first") + length)
    return runs.filter("not known").groupBy("anchor").agg(size.alias("size")).filter(F.col("size") > BATCH_BYTES).select("anchor")


def _runs_by_text(runs: DataFrame) -> DataFrame:
    return runs.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))


def _window_hashes(texts: DataFrame, length: int) -> DataFrame:
    """Every window of the given runs with the hashes of its two halves: 128 bits, since there are far more windows than runs."""
    half = length // 2

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for key, text, runs in zip(batch.column("text_key").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("runs")):
                if key == last:
                    continue
                raw, last = np.frombuffer(text.as_py(), np.uint8), key
                up, down = powers_for(len(raw))
                sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)])
                # equal texts read by different tasks have the same runs
                start = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs.as_py()]))
                left, right = (mixed((sums[end] - sums[begin]) * down[begin]).view(np.int64)
                               for begin, end in ((start, start + half), (start + half, start + length)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.full(len(start), key), start, left, right)],
                                                 names=["text_key", "start", "left", "right"])

    return texts.mapInArrow(convert, "text_key long, start long, left long, right long")


def _crowded_spans(spark: SparkSession, docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Repeated windows of runs with crowded anchors. They are counted before they meet, so that no task gets all equal ones."""
    windows = checkpoint_table(_window_hashes(docs.join(_runs_by_text(runs), "text_key"), length), spark, "repeat-windows")
    repeated = windows.groupBy("left", "right").count().filter("count > 1").select("left", "right")
    return windows.join(repeated, ["left", "right"]).select("text_key", "start", (F.col("start") + length).alias("end"))


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """A text without the given spans, the number of bytes removed and that of maximal removed runs."""
    kept, place, removed, runs = [], 0, 0, 0
    for start, end in sorted(spans):
        if start > place or not runs:
            kept.append(text[place:start])
            runs += 1
            removed += end - start
        elif end > place:
            removed += end - place
        place = max(place, end)
    return b"".join([*kept, text[place:]]), removed, runs


def remove_repeats(spark: SparkSession, df: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add to every row ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: its text without repeated strings.

    A byte is removed if a string of ``length`` bytes covers it that also starts at another place of any text, the same
    one included. All occurrences go, and strings are judged on the texts as given. Texts are read as UTF-8 bytes;
    ``kept`` is binary, since a repeat can end inside a character. Null text counts as empty. Repeated rows are texts of
    their own, so long ones remove each other. Columns of ``df`` with the names of added columns are replaced.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept", "text_key", "text")
    own = [c for c in df.columns if c == text_col or c not in added]
    docs = df.select(*[F.col(c).alias(f"own_{i}") for i, c in enumerate(own) if c != text_col], F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    runs = checkpoint_table(_text_runs(docs, length), spark, "repeat-runs")
    crowded = checkpoint_table(_crowded_anchors(runs, length), spark, "repeat-anchors")
    any_crowded, crowded = not crowded.isEmpty(), sized_broadcast(crowded)
    marks = checkpoint_table(_marked_runs(runs.join(crowded, "anchor", "left_anti").select(*runs.columns) if any_crowded else runs), spark, "repeats")
    sorted_spans = _sorted_spans(_run_bytes(docs.join(_runs_by_text(marks.filter("sort")), "text_key"), length), length)
    spans = (marks.filter("whole").select("text_key", F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end"))
             .union(sorted_spans))
    if any_crowded:
        spans = spans.union(_crowded_spans(spark, docs, runs.join(crowded, "anchor", "left_semi"), length))
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # every string of a text that occurs twice as a whole is repeated
    copied = docs.filter(F.octet_length("text") >= length).groupBy("text_key").count().filter("count > 1").select("text_key", F.lit(True).alias("copied"))
    found = spans.join(copied, "text_key", "full")
    fields = [f for f in docs.schema if f.name.startswith("own_")]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, figures = [], []
            for text, copy, found in zip(batch.column("text").cast(pa.binary()), batch.column("copied").to_pylist(), batch.column("spans")):
                raw = text.as_py()
                cuts = [(0, len(raw))] if copy else [(s["start"], s["end"]) for s in found.as_py() or ()]
                rest, removed, runs = without_spans(raw, cuts) if cuts else (raw, 0, 0)
                kept.append(rest)
                figures.append((len(raw), removed, runs))
            columns = {f.name: batch.column(f.name) for f in fields} | {"text": batch.column("text")}
            columns |= {name: pa.array(values, pa.int64()) for name, values in zip(("n_bytes", "n_removed", "n_spans"), zip(*figures))}
            yield pa.RecordBatch.from_pydict(columns | {"kept": pa.array(kept, pa.binary())})

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in fields), "text string, n_bytes long, n_removed long, n_spans long, kept binary"])
    result = docs.join(found, "text_key", "left").mapInArrow(remove, schema)
    return result.select(*[F.col("text" if c == text_col else f"own_{i}").alias(c) for i, c in enumerate(own)], "n_bytes", "n_removed", "n_spans", "kept")


def as_text(kept: str) -> Column:
    """Bytes as text, without characters of which a part is missing."""
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(spark, docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), as_text("kept").alias("text"))
