import zlib
from collections import defaultdict

from panelkit.llm import sharding


def test_shards_have_equal_bytes_and_gapless_positions(spark, docs_of):
    texts = ["é" * (i * 7 % 400) for i in range(3000)] + [None, "", "a", "a"]
    ids = [*range(len(texts) - 2), None, None]
    rows = sharding.shard_records(spark, docs_of(texts, ids=ids), shards=5).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
        if r["doc_id"] is not None:
            raw = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
    assert len(rows) == len(texts) and set(shards) == set(range(5))
    totals = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(totals) <= 1.01 * min(totals)
    assert all(sorted(r["position"] for r in own) == list(range(len(own))) for own in shards.values())
    assert sharding.shard_records(spark, docs_of(["a"]).limit(0)).count() == 0


def test_a_new_shard_moves_few_slots():
    sizes = {slot: 50 + slot * 37 % 100 for slot in range(1000)}
    before = sharding.balanced_map(sizes, 4, 1000)
    after = sharding.rebalanced_map(before, sizes, 5)
    totals = [sum(sizes[s] for s in range(1000) if after[s] == shard) for shard in range(5)]
    moved = [s for s in range(1000) if before[s] != after[s]]
    assert all(after[s] == 4 for s in moved) and len(moved) < 250
    assert max(totals) <= 1.02 * min(totals)
    # without that shard, only its slots move
    back = sharding.rebalanced_map(after, sizes, 4)
    assert max(back) == 3 and all(after[s] == 4 for s in range(1000) if back[s] != after[s])


def test_equal_texts_share_a_shard_and_stored_maps_are_edited(spark, docs_of, tmp_path):
    # 2,000 texts, a third of them in threes; one more text makes up a third of all rows
    texts = [f"text {i} " * (1 + i % 9) for i in range(2000)] + [f"text {i} " * (1 + i % 9) for i in range(0, 2000, 3)] * 2 + ["copied everywhere"] * 1600
    docs, map_dir = docs_of(texts), str(tmp_path / "map")
    first = {r["doc_id"]: r["shard"] for r in sharding.shard_records(spark, docs, shards=4, map_dir=map_dir).collect()}
    shards_of, sizes = defaultdict(set), defaultdict(int)
    for i, text in enumerate(texts):
        shards_of[text].add(first[i])
        sizes[first[i]] += len(text) + 8
    assert len(shards_of.pop("copied everywhere")) == 4 and all(len(s) == 1 for s in shards_of.values())
    assert max(sizes.values()) <= 1.02 * min(sizes.values())
    # the same documents again leave the map as it is; a fifth shard only takes documents
    again = {r["doc_id"]: r["shard"] for r in sharding.shard_records(spark, docs, shards=4, map_dir=map_dir).collect()}
    grown = {r["doc_id"]: r["shard"] for r in sharding.shard_records(spark, docs, shards=5, map_dir=map_dir).collect()}
    assert again == first and sharding.map_versions(spark, map_dir) == [1, 2, 3]
    moved = [i for i in first if grown[i] != first[i]]
    assert all(grown[i] == 4 for i in moved) and 0.1 * len(texts) < len(moved) < 0.3 * len(texts)
