"""Find groups of documents whose sets of word n-grams have a high Jaccard similarity.

The search is exact and goes in three steps.

1. Each document becomes its set of shingles, hashed to 64 bits. Equal sets are one class from here on.
2. A set can only be linked if most of its shingles occur elsewhere: what it may miss is fewer than its rarest ones.
   Shingles are sorted to see which repeat; sets with too many unique ones drop out, and then others that only shared
   shingles with those. The rest are joined into blocks by the rarest shingles that they share (prefix filter).
   Documents that merely quote the same passages drop out here.
3. Inside each block every set is a T-occurrence query against the inverted lists of the block's shingles: which
   sets occur in at least T of my lists? DivideSkip merges the short lists and probes the long ones by binary search
   for the candidates found. Sets that are already connected are not compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.hashing import ODD, mixed, powers_for
from panelkit.llm.text import read_table, small_batches
from panelkit.session import checkpoint_table

# Sets of at least this size are filtered on a share of their shingles, those with the smallest hashes. The share is
# this many times what a linked set may miss, so that what is left to share is far from nothing.
SAMPLED_SIZE = 160
SAMPLE_FACTOR = 2.5
# Sets of a block compared in one task; larger blocks are compared in pairs of chunks.
CHUNK = 4096
# How often sets that cannot be linked are taken out before the rest are joined.
FILTER_ROUNDS = 2
# Weight of a probe against a merged entry when lists are divided.
PROBE_COST = 0.01
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words, A-Z in lower case; a shorter text is one run."""
    raw = np.frombuffer(text.lower(), np.uint8)
    blank = SPACES[raw]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(raw) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers_for(len(raw))
    # a word's hash is a polynomial in its characters; white space adds nothing
    codes = mixed(np.add.reduceat(np.where(blank, 0, raw + np.uint64(1)).astype(np.uint64) * up[: len(raw)], starts) * down[starts])
    n = max(1, len(codes) - words + 1)
    hashes = np.full(n, min(len(codes), words), np.uint64)
    for i in range(min(words, len(codes))):
        hashes = hashes * np.uint64(ODD) + codes[i : i + n]
    return np.unique(mixed(hashes))


def may_miss(size: int, percent: int) -> int:
    """How many shingles of a set may be missing from a linked one."""
    return size - ceil(size * percent / 100)


def filter_tokens(shingles: np.ndarray, percent: int) -> list[np.ndarray]:
    """The hashes by which a set is compared: among small sets all (odd numbers), among large ones a share (even).

    Sets near the limit are in both, so that each linked pair has one of the two in common.
    """
    n, tokens = len(shingles), []
    if n * percent < SAMPLED_SIZE * 100:
        tokens.append(shingles | np.uint64(1))
    if n >= SAMPLED_SIZE:
        limit = int(min(1, SAMPLE_FACTOR * (1 - percent / 100)) * ((1 << 64) - 1))
        tokens.append(shingles[: np.searchsorted(shingles, np.uint64(limit), "right")] & ~np.uint64(1))
    return tokens


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by similarities of ``percent`` or more, by DivideSkip."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    rank = np.empty(len(sets), np.int64)
    rank[order] = np.arange(len(sets))
    # inverted lists: for each shingle the ranks of the sets that hold it, ascending
    tokens, owners = np.concatenate([sets[i] for i in order]), np.repeat(np.arange(len(sets)), sizes[order])
    by_token = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[by_token], owners[by_token]
    heads = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, np.int64)
    ends, names, sizes = np.append(heads[1:], len(tokens)), tokens[heads], sizes[order]
    group, links = np.arange(len(sets)), []
    for q in range(len(sets)):
        mine = np.searchsorted(names, sets[order[q]])
        lists = mine[np.argsort(ends[mine] - heads[mine], kind="stable")]
        longest = int(ends[lists[-1]] - heads[lists[-1]]) if len(lists) else 0
        if longest < 2:
            continue
        # partners are looked for among sets of the same size or larger
        least = ceil(sizes[q] * percent / 100)
        n_long = min(least - 1, int(least / (PROBE_COST * log2(longest + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = np.sort(np.concatenate([owners[heads[i] : ends[i]] for i in short if ends[i] - heads[i] > 1] or [owners[:0]]), kind="stable")
        if not len(merged):
            continue
        first = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
        found, hits = merged[first], np.diff(np.append(first, len(merged)))
        good = (hits >= least - n_long) & (found > q) & (group[found] != group[q]) & (sizes[found] * percent <= 100 * sizes[q])
        found, hits = found[good], hits[good]
        for left, i in zip(range(n_long, 0, -1), long):
            if not len(found):
                break
            possible = hits + left >= least
            found, hits = found[possible], hits[possible]
            at, held = np.searchsorted(owners[heads[i] : ends[i]], found), owners[heads[i] : ends[i]]
            hits = hits + (held[np.minimum(at, len(held) - 1)] == found)
        for other in found[100 * hits >= percent * (sizes[q] + sizes[found] - hits)]:
            if group[other] != group[q]:
                links.append((int(order[q]), int(order[other])))
                group[group == group[other]] = group[q]
    return links


def _as_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``row_key``, ``n_shingles``, ``set_code`` and how many tokens its set must share to be linked,
    as a small (``need_small``) and as a large one (``need_large``)."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes, needs = [], [], ([], [])
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set(text.as_py() or b"", words)
                sizes.append(len(shingles))
                codes.append(set_code(shingles))
                found = {int(t[0] & np.uint64(1)): max(1, len(t) - may_miss(len(shingles), percent)) for t in filter_tokens(shingles, percent) if len(t)}
                needs[0].append(found.get(1))
                needs[1].append(found.get(0))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"), "n_shingles": pa.array(sizes, pa.int64()),
                                              "set_code": pa.array(codes, pa.int64()), "need_small": pa.array(needs[0], pa.int64()), "need_large": pa.array(needs[1], pa.int64())})

    return docs.mapInArrow(convert, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, n_shingles long, set_code long, need_small long, need_large long")


def set_code(shingles: np.ndarray) -> int | None:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def _shared_tokens(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``token`` and ``set_code`` for all tokens that two or more different sets have.

    Tokens are sorted, so that neighbours tell. Within a task only the first of equal sets sends its tokens.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in small_batches(batches):
            found, codes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set(text.as_py() or b"", words)
                if (code := set_code(shingles)) not in seen:
                    seen.add(code)
                    found += filter_tokens(shingles, percent)
                    codes.append(np.full(sum(map(len, filter_tokens(shingles, percent))), code))
            yield pa.RecordBatch.from_pydict({"token": np.concatenate(found).view(np.int64), "set_code": np.concatenate(codes)})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in (b for b in batches if b.num_rows):
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            # the last row waits for its successor; the row before it is kept for comparison
            held = [np.concatenate(pair) for pair in zip(held or [c[:1] for c in columns], columns)]
            yield kept(held, slice(1, -1))
            held = [c[-2:] for c in held]
        if held:
            yield kept(held, slice(1, None))

    def kept(held: list[np.ndarray], rows: slice) -> pa.RecordBatch:
        other = (held[0][1:] == held[0][:-1]) & (held[1][1:] != held[1][:-1])
        use = (np.append(False, other) | np.append(other, False))[rows]
        return pa.RecordBatch.from_pydict({"token": held[0][rows][use], "set_code": held[1][rows][use]})

    return (docs.select("text").mapInArrow(tokens, "token long, set_code long").repartition("token").sortWithinPartitions("token", "set_code")
            .mapInArrow(shared, "token long, set_code long"))


def _candidate_links(spark: SparkSession, shared: DataFrame, needs: DataFrame) -> DataFrame:
    """Links between sets that share one of their rarest tokens; sets that cannot be linked at all have none.

    ``needs`` has the least number of shared tokens by ``set_code`` and ``large``.
    """
    # the sort behind these rows is not repeated for each use
    rows = checkpoint_table(shared, spark, "similarity").withColumn("large", F.col("token") % 2 == 0)
    for _ in range(FILTER_ROUNDS):
        alive = rows.groupBy("set_code", "large").agg(F.count("*").alias("n")).join(needs, ["set_code", "large"]).filter("n >= need")
        rows = (rows.select("token", "set_code", "large").join(alive.select("set_code", "large", "need"), ["set_code", "large"])
                .withColumn("df", F.count("*").over(Window.partitionBy("token"))).filter("df > 1"))
        rows = checkpoint_table(rows, spark, "similarity")
    of_set = Window.partitionBy("set_code", "large")
    rarest = (rows.withColumn("n", F.count("*").over(of_set)).withColumn("place", F.row_number().over(of_set.orderBy("df", "token")))
              .filter("place <= n - need + 1"))
    before = F.lag("set_code").over(Window.partitionBy("token").orderBy("set_code"))
    return rarest.select(F.col("set_code").alias("a"), before.alias("b")).filter("a <> b")


def _links_in_blocks(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links between the sets of each block; ``members`` has ``task``, ``set_code`` and ``text``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((task.as_py(), code.as_py(), text.as_py()) for batch in batches for task, code, text in zip(*batch.columns))
        for _, group in groupby(rows, key=lambda row: row[0]):
            sets = {code: shingle_set(text.encode(), words) for _, code, text in group}
            codes = list(sets)
            links = similar_sets(list(sets.values()), percent)
            if links:
                yield pa.RecordBatch.from_pydict({"a": pa.array([codes[i] for i, _ in links], pa.int64()), "b": pa.array([codes[j] for _, j in links], pa.int64())})

    return (members.select("task", "set_code", "text").repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "a long, b long"))


def similar_groups(spark: SparkSession, df: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``row_key``, ``n_shingles``, ``component_id`` and ``component_key``.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``
    per cent. ``component_id`` is the smallest id that links can reach from a row, its own included.
    ``component_key`` tells components apart even where ids are null; it is null for rows without shingles. ``row_key`` is
    a hash of id and text.

    A text of fewer words is one shingle. Null texts and texts without words have no shingles and are linked with
    nothing. Repeated rows are linked like any equal texts; null ids never name a component unless all its ids are null.
    """
    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"))
    rows = checkpoint_table(_as_sets(docs, words, percent), spark, "similarity")
    sets = (rows.filter("set_code is not null").groupBy("set_code")
            .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.min("need_small").alias("need_small"), F.min("need_large").alias("need_large")))
    needs = (sets.select("set_code", F.lit(False).alias("large"), F.col("need_small").alias("need"))
             .union(sets.select("set_code", F.lit(True), "need_large")).filter("need is not null"))

    blocks = connected_components(spark, _candidate_links(spark, _shared_tokens(docs, words, percent), needs))
    sizes = blocks.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    # a block of several chunks is compared chunk by chunk: each pair of chunks meets in one task
    chunked = (blocks.join(sizes, "component").join(sets.select(F.col("set_code").alias("node"), "row_key"), "node")
               .withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
               .select("row_key", F.col("node").alias("set_code"),
                       F.xxhash64("component", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("task")))
    links = _links_in_blocks(chunked.join(docs.select("row_key", "text"), "row_key"), words, percent)

    linked = connected_components(spark, links)
    firsts = (sets.join(linked, F.col("set_code") == F.col("node"), "left")
              .select("set_code", "first_id", F.coalesce("component", "set_code").alias("component")))
    # the component is named after its smallest document id, not after its smallest set
    named = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (rows.join(firsts.join(named, "component").select("set_code", "component_id", "component"), "set_code", "left")
            .select("doc_id", "row_key", "n_shingles", F.when(F.col("set_code").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.col("component").alias("component_key")))


def one_of_each_group(spark: SparkSession, df: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` without near duplicates: of each component the row with the smallest id stays.

    Rows without shingles all stay, but exactly repeated ones count once.
    """
    groups = similar_groups(spark, df, words, percent, id_col, text_col)
    first = groups.filter("component_key is not null").groupBy("component_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("__key"))
    kept = first.select("__key").union(groups.filter("component_key is null").select("row_key")).distinct()
    return (df.withColumn("__key", F.xxhash64(F.col(id_col), F.col(text_col))).join(kept, "__key", "left_semi")
            .dropDuplicates(["__key"]).drop("__key"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(spark, read_table(spark, tables_dir, "documents"), words=4, percent=85).select("doc_id", "n_shingles", "component_id")
