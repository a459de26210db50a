"""Shards of nearly equal size by fixed virtual slots.

Records are hashed into a fixed number of slots. A small map says which shard holds each slot; the map is balanced by
the bytes in the slots, stored under a version, and edited rather than rebuilt when shards are added, so that only the
records of the moved slots change their place.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from firmlens.session import materialize

#: Bytes that a record takes beside its text.
RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """``shard_of[slot]`` is the shard that holds a slot, under one version of the map."""

    version: int
    shards: int
    shard_of: tuple[int, ...]


def balance(slot_bytes: list[int], shards: int) -> SlotMap:
    """The first map: slots from the largest to the smallest, each to the shard with the fewest bytes so far."""
    heap = [(0, shard) for shard in range(shards)]
    shard_of = [0] * len(slot_bytes)
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        held, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (held + slot_bytes[slot], shard))
    return SlotMap(1, shards, tuple(shard_of))


def grow(current: SlotMap, slot_bytes: list[int], shards: int) -> SlotMap:
    """The map under the next version, for more shards: the fullest shards hand slots over until the new ones hold
    an equal share. No slot moves between old shards."""
    held = [0] * shards
    slots_of: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(current.shard_of):
        held[shard] += slot_bytes[slot]
        slots_of[shard].append(slot)
    for slots in slots_of:
        slots.sort(key=lambda s: (slot_bytes[s], s))
    shard_of, share = list(current.shard_of), sum(slot_bytes) / shards
    donors = [(-held[shard], shard) for shard in range(current.shards)]
    heapq.heapify(donors)
    for new in range(current.shards, shards):
        while donors and held[new] < share:
            full, donor = heapq.heappop(donors)
            if not slots_of[donor]:
                continue
            slot = slots_of[donor].pop()
            if held[new] + slot_bytes[slot] > share + slot_bytes[slot] / 2:
                break
            shard_of[slot] = new
            held[new] += slot_bytes[slot]
            heapq.heappush(donors, (full + slot_bytes[slot], donor))
    return SlotMap(current.version + 1, shards, tuple(shard_of))


def map_table(spark: SparkSession, *maps: SlotMap) -> DataFrame:
    """Maps as rows of ``version``, ``virtual_slot`` and ``shard``; as many rows as there are slots in each."""
    parts = [spark.range(1).select(F.lit(m.version).alias("version"),
                                   F.posexplode(F.from_json(F.lit(json.dumps(m.shard_of)), "array<int>"))
                                   .alias("virtual_slot", "shard")) for m in maps]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table


def store_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> None:
    """Add one version of the map to the stored ones; storing a version again replaces it."""
    (map_table(spark, slot_map).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(folder))


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """A stored map, by default the newest."""
    stored = spark.read.parquet(folder)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    rows = stored.where(F.col("version") == version).orderBy("virtual_slot").collect()
    shard_of = tuple(row["shard"] for row in rows)
    return SlotMap(version, max(shard_of) + 1, shard_of)


def sized(docs: DataFrame, slots: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size, text checksum and virtual slot of every record.

    The slot comes from the key and the checksum together, so records that share a key (or have none) still spread."""
    body: Column = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), (F.octet_length(body) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def shard(docs: DataFrame, shards: int, slots: int = 4096, map_folder: str | None = None,
          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every record with its shard and its place there: ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``,
    ``shard``, ``slot`` (place in the shard, without gaps from 0) and ``next_shard`` (under the map for one shard more).

    The text is read once; what follows works on the narrow rows. Totals per virtual slot are a fixed number of rows,
    which the driver balances over the shards. Places are numbered inside each virtual slot and shifted by what the
    shard's earlier slots hold, so no task ever sorts a whole shard. With ``map_folder`` both versions of the map are
    stored there. Repeated records each get a place. An empty table gives an empty result."""
    spark = docs.sparkSession
    rows = materialize(sized(docs, slots, key, text))
    slot_bytes, slot_rows = [0] * slots, [0] * slots
    for total in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect():
        slot_bytes[total["virtual_slot"]], slot_rows[total["virtual_slot"]] = total["bytes"], total["rows"]
    now = balance(slot_bytes, shards)
    grown = grow(now, slot_bytes, shards + 1)
    if map_folder:
        store_map(spark, map_folder, now)
        store_map(spark, map_folder, grown)
    first, filled = [], [0] * shards
    for slot, shard_id in enumerate(now.shard_of):
        first.append(filled[shard_id])
        filled[shard_id] += slot_rows[slot]
    places = json.dumps([{"s": s, "a": a, "b": b, "f": f}
                         for s, (a, b, f) in enumerate(zip(now.shard_of, grown.shard_of, first, strict=True))])
    place = spark.range(1).select(F.inline(F.from_json(F.lit(places), "array<struct<s:int,a:int,b:int,f:bigint>>"))).select(
        F.col("s").alias("virtual_slot"), F.col("a").alias("shard"), F.col("b").alias("next_shard"), F.col("f").alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("nth", F.row_number().over(within)).join(F.broadcast(place), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("first") + F.col("nth") - 1).alias("slot"), "next_shard"))
