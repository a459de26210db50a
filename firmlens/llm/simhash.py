"""Groups of near copies by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits. Equal fingerprints are merged before
anything is compared, so a text with a million copies counts once. Distinct fingerprints are laid in bands that any
two linked ones must share, and each carries a table of its distances to reference fingerprints (pivots). By the
triangle inequality, linked fingerprints have nearly equal distances to every pivot; pairs that do not are dropped
without comparing the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Pivot fingerprints: hashes of small numbers, so far from each other. Their distances fit a byte each, eight to a long.
PIVOTS = tuple(xxhash.xxh64_intdigest(str(i).encode(), 42) for i in range(16))


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the hashes of all runs of ``words`` words."""
    split = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not split:
        return 0
    shingles = list(map(b" ".join, zip(*(split[i:] for i in range(words))))) or [b" ".join(split)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles), "<u8", len(shingles))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (as a signed long) of every row."""
    body = F.coalesce(F.col(text), F.lit(""))
    picked = docs.select(F.col(key).alias("doc_id"), F.xxhash64(body).alias("text_key"), F.encode(body, "UTF-8").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(value.as_py(), words) for value in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(values)], ["doc_id", "text_key", "fingerprint"])

    return picked.mapInArrow(hashed, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, text_key long, fingerprint long")


def _pivot_table(fingerprint: Column, pivots: tuple[int, ...]) -> Column:
    """Distances to up to eight pivots, one byte each."""
    signed = [p - (1 << 64) if p >> 63 else p for p in pivots]
    return reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(F.bit_count(fingerprint.bitwiseXOR(F.lit(p))).cast("long"), 8 * i)
                                               for i, p in enumerate(signed)])


def links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (``u``, ``v``), u < v, of the distinct values in ``fingerprint`` that differ in at most ``distance`` bits.

    The bits are cut into ``distance`` + 3 bands. Linked fingerprints agree in three of them at least, so each
    fingerprint is listed once for every choice of three, and only those listed together can be a pair."""
    bands = distance + 3
    edges = [BITS * i // bands for i in range(bands + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, 3)):
        mask = sum(chosen)
        keys.append(F.struct(F.lit(number).alias("bands"), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits")))
    tables = [_pivot_table(F.col("fingerprint"), PIVOTS[i:i + 8]) for i in range(0, len(PIVOTS), 8)]
    listed = distinct.select("fingerprint", *[t.alias(f"pivots{i}") for i, t in enumerate(tables)], F.explode(F.array(*keys)).alias("key"))
    listed = listed.select("fingerprint", *[f"pivots{i}" for i in range(len(tables))], "key.bands", "key.bits")
    a, b = listed.alias("a"), listed.alias("b")

    def near(i: int) -> Column:
        at = lambda side: F.shiftrightunsigned(F.col(f"{side}.pivots{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(255))
        return F.abs(at("a") - at("b")) <= distance

    meets = ((F.col("a.bands") == F.col("b.bands")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
             & reduce(lambda x, y: x & y, [near(i) for i in range(len(PIVOTS))])
             & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance))
    return a.join(b, meets).select(F.col("a.fingerprint").alias("u"), F.col("b.fingerprint").alias("v")).distinct()


def chains(links: DataFrame, most_rounds: int = 100) -> DataFrame:
    """The group of every value in ``u`` and ``v``: ``node`` and ``root``, which is one member for all that links join,
    directly or through others.

    In every round each value gives way to its first neighbour, in an order drawn anew, if that comes before it. Links then
    join what is left, so in long chains and around values with many links alike a share of the values goes each time."""
    links = materialize(links.select("u", "v").union(links.select("v", "u")).where("u != v").distinct())
    found = links.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
    for number in range(most_rounds):
        if links.isEmpty():
            return found
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(number)).alias("place"), F.col(c).alias("value"))
        first = links.groupBy("u").agg(F.min(drawn("v")).alias("first")).where(F.col("first") < drawn("u"))
        moved = materialize(first.select(F.col("u").alias("old"), F.col("first.value").alias("new")))
        left, right = (moved.select(F.col("old").alias(f"old_{c}"), F.col("new").alias(f"new_{c}")) for c in "uv")
        links = links.join(left, F.col("u") == F.col("old_u"), "left").join(right, F.col("v") == F.col("old_v"), "left")
        links = materialize(links.select(F.coalesce("new_u", "u").alias("u"), F.coalesce("new_v", "v").alias("v")).where("u != v").distinct())
        found = materialize(found.join(moved, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root")))
    raise RuntimeError(f"groups are not settled after {most_rounds} rounds")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: ``doc_id``, ``text_key``, ``fingerprint``, ``group_fingerprint`` (one per group) and
    ``component_id`` (the smallest ``doc_id`` of the group; NULL if none of the group has one).

    Groups are chains of links. Documents without words have fingerprint 0 and are linked like any other. Repeated rows
    each stay in the result."""
    hashed = materialize(fingerprints(docs, words, key, text))
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = chains(links(distinct, distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("group_fingerprint"))
    smallest = rooted.groupBy("group_fingerprint").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "group_fingerprint").select("fingerprint", "group_fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "group_fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest key; all columns stay. Documents with a NULL
    key come after those with one. Of rows with equal key and text one stays."""
    groups = near_copies(docs, words, distance, key, text)
    first = groups.groupBy("group_fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull().alias("keyless"), "doc_id", "text_key")).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_key").alias("_kept_text"))
    marked = docs.withColumn("_text_key", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    same = (marked["_text_key"] == kept["_kept_text"]) & marked[key].eqNullSafe(kept["_kept_id"])
    return marked.join(kept, same, "left_semi").dropDuplicates([key, "_text_key"]).select(*docs.columns)
