"""Assign records to shards through fixed virtual slots.

Records are hashed by their text into a fixed number of slots, far more than there are shards, so that equal texts stay
together. Only totals per slot decide the placement: a slot map, stored with a version, names the shard of every slot.
When a map exists already, it is edited instead of planned anew: new totals or another number of shards move few slots,
and only the records in those are copied. The map has one row per slot at any size of the data, so it is planned in one
place and broadcast.

A text whose copies would fill much of a shard is the exception: its copies are spread over all slots by their id.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.text import read_table
from panelkit.session import checkpoint_table, run_dir
from panelkit.sources import filesystem

SLOTS = 8192
SHARDS = 24
# Bytes that a record takes besides its text.
RECORD_BYTES = 8
# Copies of one text stay together up to this share of a shard's mean size.
GROUP_SHARE = 0.25
# Every slot is numbered in this many parts, so that no task sorts all copies of a frequent text.
SLOT_PARTS = 16
MAP_SCHEMA = "slot int, shard int, slot_bytes long, slot_rows long, first_row long"


def balanced_map(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """Shard of every slot: the largest slots first, each to the shard with the fewest bytes so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        total, shard = heap[0]
        placed[slot] = shard
        heapq.heapreplace(heap, (total + slot_bytes.get(slot, 0), shard))
    return placed


def rebalanced_map(placed: list[int], slot_bytes: dict[int, int], shards: int) -> list[int]:
    """Edit a map for ``shards`` shards by moving few slots.

    Slots of shards that no longer exist go to the shard with the fewest bytes. Others move only from shards above the
    mean, and only if that lowers the larger of the two; all other slots stay where they are.
    """
    totals, held, homeless = [0] * shards, [[] for _ in range(shards)], []
    placed, by_size = list(placed), lambda slot: (-slot_bytes.get(slot, 0), slot)
    for slot, shard in enumerate(placed):
        if shard >= shards:
            homeless.append(slot)
            continue
        totals[shard] += slot_bytes.get(slot, 0)
        held[shard].append(slot)
    for slot in sorted(homeless, key=by_size):
        placed[slot] = min(range(shards), key=totals.__getitem__)
        totals[placed[slot]] += slot_bytes.get(slot, 0)
    mean = sum(totals) / shards
    for giver in sorted(range(shards), key=lambda s: -totals[s]):
        for slot in sorted(held[giver], key=by_size):
            size, taker = slot_bytes.get(slot, 0), min(range(shards), key=totals.__getitem__)
            if size and totals[giver] - size >= mean and totals[taker] + size < totals[giver]:
                placed[slot] = taker
                totals[giver] -= size
                totals[taker] += size
    return placed


def map_versions(spark: SparkSession, map_dir: str) -> list[int]:
    """Numbers of the versions in ``map_dir``, unfinished ones included."""
    return sorted(int(name.split("=")[1]) for name in filesystem.list_subdirs(spark, map_dir) if name.startswith("version="))


def load_map(spark: SparkSession, map_dir: str) -> tuple[list[int], list[int]] | None:
    """Shard of every slot and the keys of spread texts in the newest finished version; None if there is none."""
    for version in reversed(map_versions(spark, map_dir)):
        folder = f"{map_dir}/version={version}"
        if filesystem.exists(spark, f"{folder}/slots/_SUCCESS"):
            placed = [r["shard"] for r in spark.read.parquet(f"{folder}/slots").orderBy("slot").collect()]
            return placed, [r["text_key"] for r in spark.read.parquet(f"{folder}/spread_texts").collect()]
    return None


def save_map(spark: SparkSession, map_dir: str, placed: list[int], stats: dict[int, tuple[int, int]], spread: list[int]) -> DataFrame:
    """Write the map as the next version under ``map_dir`` and read its slots back.

    ``stats`` has bytes and rows by slot. ``first_row`` is the number of rows that the shard holds in earlier slots.
    """
    rows, before = [], {}
    for slot, shard in enumerate(placed):
        size, count = stats.get(slot, (0, 0))
        rows.append((slot, shard, size, count, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + count
    folder = f"{map_dir}/version={max(map_versions(spark, map_dir), default=0) + 1}"
    spark.createDataFrame([(key,) for key in spread], "text_key long").coalesce(1).write.parquet(f"{folder}/spread_texts")
    # written last: its success marks the version as finished
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/slots")
    return spark.read.parquet(f"{folder}/slots")


def shard_records(spark: SparkSession, df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS,
                  slots: int = SLOTS, map_dir: str | None = None) -> DataFrame:
    """One row per record: id, ``size`` in bytes, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position`` there.

    Shards get nearly equal bytes, and equal texts share a shard unless their copies exceed ``GROUP_SHARE`` of one.
    Positions number the records of a shard from 0 without gaps. Null text counts as empty; null and repeated ids are
    records like any other; an empty table gives an empty result.

    The newest slot map in ``map_dir`` is edited and stored as the next version; without one, a new map is planned.
    The default is a new folder under the shared directory. A map keeps its number of slots, whatever ``slots`` says.
    """
    map_dir = map_dir or run_dir(spark, "slot-map")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # the texts are read once; all later steps use these few numbers
    records = checkpoint_table(df.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")), spark, "shard-records")

    known = load_map(spark, map_dir)
    placed, spread = known or (None, [])
    slots = len(placed) if placed else slots
    limit = (records.agg(F.sum("size")).first()[0] or 0) / shards * GROUP_SHARE
    # at most shards / GROUP_SHARE texts can be that large
    large = records.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).filter((F.col("bytes") > limit) & (F.col("n") > 1))
    spread = sorted({*spread, *(r["text_key"] for r in large.collect())})
    key = F.when(F.col("text_key").isin(spread), F.xxhash64("text_key", "doc_id")).otherwise(F.col("text_key"))
    records = (records.withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))
               .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SLOT_PARTS)).cast("int")))

    # at most one row per slot and part, whatever the size of the data
    parts = records.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    stats = {r["virtual_slot"]: (r["bytes"], r["n"]) for r in parts.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).collect()}
    sizes = {slot: size for slot, (size, _) in stats.items()}
    placed = rebalanced_map(placed, sizes, shards) if placed else balanced_map(sizes, shards, slots)
    slot_map = save_map(spark, map_dir, placed, stats, spread).select(F.col("slot").alias("virtual_slot"), "shard", "first_row")

    earlier = Window.partitionBy("virtual_slot").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("part_start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(slot_map), "virtual_slot")
              .select("virtual_slot", "part", "shard", (F.col("first_row") + F.col("part_start")).alias("start")))
    in_part = Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("__n", F.row_number().over(in_part) - 1)
            .join(F.broadcast(starts), ["virtual_slot", "part"])
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("__n")).alias("position")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and position of every document, shards holding nearly equal bytes and equal texts together."""
    return (shard_records(spark, read_table(spark, tables_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))
