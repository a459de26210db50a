"""Shards: sizes, places, versions of the slot map."""

import zlib

from firmlens.llm import sharding

from .rows import ODD_TEXTS, collected, documents


def test_rows_have_one_place_each(spark, scratch_dir):
    texts = ODD_TEXTS + [f"text number {i} " * (i % 50) for i in range(2000)]
    rows = collected(sharding.shard(documents(spark, texts), 7, slots=512, map_folder=f"{scratch_dir}/map"))
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        body = (text or "").encode()
        assert (rows[i]["size"], rows[i]["text_crc32"]) == (len(body) + 16, zlib.crc32(body))
    for shard in range(7):
        assert sorted(r["slot"] for r in rows.values() if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows.values())))
    held = [sum(r["size"] for r in rows.values() if r["shard"] == s) for s in range(7)]
    assert max(held) < 1.05 * min(held)
    grown = [sum(r["size"] for r in rows.values() if r["next_shard"] == s) for s in range(8)]
    assert max(grown) < 1.25 * min(grown)
    assert all(r["next_shard"] in (r["shard"], 7) for r in rows.values())
    old, new = sharding.load_map(spark, f"{scratch_dir}/map", 1), sharding.load_map(spark, f"{scratch_dir}/map")
    assert (old.version, old.shards, new.version, new.shards) == (1, 7, 2, 8)
    assert all(old.shard_of[r["virtual_slot"]] == r["shard"] for r in rows.values())


def test_repeated_and_keyless_records_and_an_empty_table(spark):
    one = documents(spark, ["a", "b", None])
    keyless = one.selectExpr("CAST(NULL AS bigint) AS doc_id", "text")
    rows = sharding.shard(one.select("doc_id", "text").union(one.select("doc_id", "text")).union(keyless), 2, slots=16).collect()
    assert len(rows) == 9 and len({(r["shard"], r["slot"]) for r in rows}) == 9
    assert sharding.shard(one.limit(0), 2, slots=16).count() == 0
