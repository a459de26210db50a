"""Removal of long passages that stand more than once in a collection, by suffix arrays.

A passage repeats if all its bytes also start at another place, in the same document or another. Every window of
``length`` bytes is assigned to an anchor: the place within it whose next bytes have the smallest hash. Equal windows
have their anchors at the same distance from their start, so only stretches of text around equal anchors can hold equal
windows, and these are few. Stretches that occur in whole more than once are found by counting. Those that agree
around their anchor and part further out are put together, as short strings of the blocks between the places where they
part, and a suffix array of these strings tells how far each start agrees with any other.

Around a very common anchor there may be more different stretches than one task can hold. Their windows are then split by
how far they start before the anchor. The windows of a part share more text than all of them did, so stretches that differ
there no longer meet; what is left shrinks to the windows that reach over the place where a common passage ends.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 200
GRAM = 8
#: Starts handled at once within a text; their places must fit the low bits of an anchor's rank.
BLOCK_BITS = 20
#: Different stretches around equal anchors that one suffix array compares. More are first parted by further content.
LARGEST_GROUP = 500
#: Parts that the windows of a stretch are split into at each step of that, by how far they start before the anchor.
PARTS = 6


def suffix_order(text: list[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order of the suffixes.

    Suffixes are first grouped by their longest Lyndon prefix. Groups start out as the suffixes with the same first symbol
    and are finished from the highest down: the prefix of each member's previous smaller suffix grows by the member's own,
    so that suffix moves up within its group. A suffix's place in its group then follows from the suffix after its prefix,
    which is lower and so already in order."""
    size = len(text)
    group, members, stop, start_of = [0] * size, {}, {}, {}
    at = 0
    for _, same in groupby(sorted(range(size), key=text.__getitem__), key=text.__getitem__):
        members[at] = list(same)
        for i in members[at]:
            group[i] = at
        stop[at] = at + len(members[at])
        start_of[stop[at]] = at
        at = stop[at]
    smaller = [-1] * size
    end = size
    while end:
        this = start_of[end]
        grown = Counter()
        for i in sorted(i for i in members[this] if group[i] == this):
            j = i - 1
            while j >= 0 and group[j] >= this:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                grown[j] += 1
        moved: dict[int, dict[int, list[int]]] = {}
        for i, times in grown.items():
            moved.setdefault(group[i], {}).setdefault(times, []).append(i)
        for old, by_times in moved.items():
            right = stop[old]
            for times in sorted(by_times, reverse=True):
                left = right - len(by_times[times])
                members[left], stop[left], start_of[right] = by_times[times], right, left
                for i in by_times[times]:
                    group[i] = left
                right = left
            if right > old:
                stop[old], start_of[right] = right, old
        end = this
    order, free, placed = [0] * size, list(range(size)), [False] * size
    for rank in range(-1, size):
        i = (order[rank] if rank >= 0 else size) - 1
        while i >= 0 and not placed[i]:
            placed[i] = True
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = smaller[i]
    return order


def longest_matches(text: list[int]) -> list[int]:
    """For each start in ``text``, how many symbols it has in common with the start most like it."""
    order = suffix_order(text)
    rank = [0] * len(text)
    for place, i in enumerate(order):
        rank[i] = place
    longest, same = [0] * len(text), 0
    for i, place in enumerate(rank):
        if not place:
            same = 0
            continue
        j = order[place - 1]
        while max(i, j) + same < len(text) and text[i + same] == text[j + same]:
            same += 1
        longest[i], longest[j] = max(longest[i], same), max(longest[j], same)
        same = max(same - 1, 0)
    return longest


def _partings(texts: Iterable[bytes]) -> list[int]:
    """The lengths at which any two of the texts cease to agree, ascending."""
    ordered, found = sorted(set(texts)), set()
    for a, b in zip(ordered, ordered[1:]):
        size = min(len(a), len(b))
        differs = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
        found.add(size - (differs.bit_length() + 7) // 8)
    return sorted(found - {0})


def compare(stretches: list[tuple[bytes, int]], nearest: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeated starts in stretches that agree around their anchors.

    A stretch is its text and the anchor's place in it; its starts lie from 0 to ``nearest`` bytes before the anchor.
    Gives the stretch's number and the first and last distance before the anchor of starts that repeat."""
    lefts, rights = [text[:at][::-1] for text, at in stretches], [text[at:] for text, at in stretches]
    left_cuts, right_cuts = _partings(lefts), _partings(rights)
    symbols: dict[tuple[int, bytes], int] = {}
    text, reach, begins = [], [], []
    for number, (left, right) in enumerate(zip(lefts, rights)):
        edges = [0, *(cut for cut in left_cuts if cut < len(left)), len(left)] if left else [0]
        for low, high in reversed(list(zip(edges, edges[1:]))):
            begins.append((len(text), number, low + 1, high))
            text.append(symbols.setdefault((-1 - low, left[low:high]), len(symbols)))
            reach.append(-low)
        begins.append((len(text), number, 0, 0))
        edges = [0, *(cut for cut in right_cuts if cut < len(right)), len(right)]
        for low, high in zip(edges, edges[1:]):
            text.append(symbols.setdefault((low, right[low:high]), len(symbols)))
            reach.append(high)
        text.append(-1 - number)  # no two ends are equal
        reach.append(0)
    longest = longest_matches(text)
    for i, number, low, high in begins:
        if longest[i]:
            low = max(low, nearest[number], length - reach[i + longest[i] - 1])
            if low <= high:
                yield number, low, high


def _choices(length: int) -> int:
    """How many places of a window can be its anchor. More make fewer anchors, but leave less text that all windows share."""
    return min(length - GRAM, length * 4 // 5)


def anchors(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of all windows of ``length`` bytes, in blocks: their places, and the first and last start each serves.

    A window's anchor is the leftmost place with the smallest hash among its first ``_choices``."""
    choices = _choices(length)
    for begin in range(0, len(text) - length + 1, 1 << BLOCK_BITS):
        starts = min(1 << BLOCK_BITS, len(text) - length + 1 - begin)
        places = starts + choices - 1
        ranks = np.ndarray(places, "<u8", text, begin, (1,)) * np.uint64(0x9E3779B97F4A7C15)
        ranks ^= ranks >> np.uint64(29)
        ranks *= np.uint64(0xBF58476D1CE4E5B9)
        low_bits = np.uint64((2 << BLOCK_BITS) - 1)
        ranks = ranks & ~low_bits | np.arange(places, dtype=np.uint64)
        spanned = 1
        while spanned < choices:
            step = min(spanned, choices - spanned)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            spanned += step
        chosen = (ranks & low_bits).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        yield chosen[first] + begin, first + begin, np.append(first[1:], starts) - 1 + begin


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    """Every anchor of every text, with hashes of what all its windows share (``core``) and of all they cover (``stretch``).

    ``place`` packs the first start, and how far the anchor and the last start are from it, as so many rows are shuffled."""
    core = length - _choices(length) + 1
    names = ["row", "place", "core", "stretch"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row, value in zip(batch["row"], batch["text"]):
                text = value.as_py()
                view = memoryview(text)
                for at, first, last in anchors(text, length):
                    places = at.tolist()
                    cores = [digest(view[i:i + core]) for i in places]
                    stretches = [digest(view[a:b + length], i - a) for i, a, b in zip(places, first.tolist(), last.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), row.as_py())), pa.array(first << 16 | at - first << 8 | last - first),
                                                      _signed(cores), _signed(stretches)], names)

    return texts.mapInArrow(listed, "row long, place long, core long, stretch long")


def _placed(place: Column) -> list[Column]:
    first = F.shiftright(place, 16)
    return [(first + F.shiftright(place, 8).bitwiseAND(F.lit(255))).alias("at"), first.alias("first"), (first + place.bitwiseAND(F.lit(255))).alias("last")]


def _parted(texts: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """One text of every stretch that shares its core with a different one."""
    kinds = stretches.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    asked = stretches.join(kinds, "core").groupBy("row").agg(F.collect_list(F.struct("core", "kinds", "places", *_placed(F.col("place")))).alias("asked"))
    names = ["core", "kinds", "places", "at", "first", "last"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value, asked in zip(batch["row"], batch["text"], batch["asked"]):
                text, fields = value.as_py(), asked.values.flatten()
                bodies = [text[a:b + length] for a, b in zip(fields[4].to_pylist(), fields[5].to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bodies), row.as_py())), *fields, pa.array(bodies, pa.binary())], ["row", *names, "body"])

    return texts.join(asked, "row").select("row", "text", "asked").mapInArrow(
        cut, "row long, core long, kinds long, places long, at long, first long, last long, body binary")


def _compared(parted: DataFrame, length: int) -> DataFrame:
    """Repeated starts in stretches with different ones around an equal core, each group of them in one suffix array."""
    columns = ["core", "row", "places", "at", "first", "last", "body"]

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in columns)))
        found: list[tuple[int, int, int]] = []
        for _, same in groupby(rows, itemgetter(0)):
            group = list(same)
            for number, low, high in compare([(body, at - first) for _, _, _, at, first, _, body in group],
                                             [at - last for _, _, _, at, _, last, _ in group], length):
                _, row, places, at, *_ = group[number]
                if places == 1:  # others repeat as a whole
                    found.append((row, at - high, at - low))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["row", "low", "high"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["row", "low", "high"])

    return parted.select(*columns).repartition("core").sortWithinPartitions("core").mapInArrow(matched, "row long, low long, high long")


def _split(stretches: DataFrame, length: int, width: int) -> DataFrame:
    """The parts of stretches whose windows start less than ``width`` bytes apart, at distances from the anchor that are the
    same for all, with new hashes of what the windows of a part share and of all they cover."""
    names = ["row", "places", "at", "first", "last", "core", "stretch", "body"]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, places, at, first, last, body in zip(*(batch[name].to_pylist() for name in ("row", "places", "at", "first", "last", "body"))):
                for part in range((at - last) // width, (at - first) // width + 1):
                    near, far = part * width, part * width + width - 1  # distances of the whole part, and of its windows here
                    low, high = max(first, at - far), min(last, at - near)
                    shared, covered = body[at - near - first:at - far + length - first], body[low - first:high + length - first]
                    found.append((row, places, at, low, high, xxhash.xxh3_64_intdigest(shared, near << 16 | width),
                                  xxhash.xxh3_64_intdigest(covered, at - low), covered))
            columns = list(zip(*found)) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:5]], _signed(columns[5]), _signed(columns[6]), pa.array(columns[7], pa.binary())], names)

    return stretches.mapInArrow(parts, "row long, places long, at long, first long, last long, core long, stretch long, body binary")


def _small_groups(parted: DataFrame, folder: str, length: int) -> tuple[DataFrame, DataFrame]:
    """``parted`` with large groups split until all are small, and the starts that turn out to repeat on the way."""
    spark, width, step = parted.sparkSession, _choices(length), 0
    small, large = parted.where(F.col("kinds") <= LARGEST_GROUP), parted.where(F.col("kinds") > LARGEST_GROUP)
    repeated = parted.select("row", F.col("first").alias("low"), F.col("last").alias("high")).where(F.lit(False))
    while width > 1 and not large.isEmpty():
        width, step = -(-width // PARTS), step + 1
        _split(large, length, width).write.parquet(f"{folder}/split{step}", compression="zstd")
        parts = spark.read.parquet(f"{folder}/split{step}")
        places = parts.groupBy("core", "stretch").agg(F.sum("places").alias("places"), F.first(F.struct("row", "at", "first", "last", "body")).alias("one"))
        kinds = places.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        places.join(kinds, "core").select("core", "kinds", "places", "one.*").write.parquet(f"{folder}/parted{step}", compression="zstd")
        again = places.where("places > 1").select("core", "stretch")
        repeated = repeated.union(parts.where("places = 1").join(again, ["core", "stretch"], "left_semi").select("row", "first", "last"))
        rest = spark.read.parquet(f"{folder}/parted{step}")
        small, large = small.unionByName(rest.where(F.col("kinds") <= LARGEST_GROUP)), rest.where(F.col("kinds") > LARGEST_GROUP)
    return small, repeated


def _merged(starts: list[int], length: int) -> np.ndarray:
    """Maximal runs of bytes, as rows of begin and end, that windows from the packed ranges of starts cover."""
    packed = np.sort(np.array(starts, np.int64))
    begins, ends = packed >> 32, np.maximum.accumulate((packed & 0xFFFFFFFF) + length)
    new = np.append(True, begins[1:] > ends[:-1])
    return np.stack([begins[new], ends[np.append(new[1:], True)]], axis=1)


def _stored(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a number in ``row``, stored in buckets of it: joins on ``row`` then leave the texts where they are."""
    spark, name = docs.sparkSession, f"rows_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = docs.withColumn("row", F.monotonically_increasing_id()).repartition(buckets, "row")
    numbered.write.bucketBy(buckets, "row").option("path", folder).option("compression", "zstd").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name in the catalog; the files stay
    return stored


def remove_repeats(docs: DataFrame, folder: str, length: int = LENGTH, text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the UTF-8 bytes of ``text`` that no repeated passage covers) and ``removed`` (the covered runs,
    as begin and end), in place of columns with these names.

    A passage of ``length`` bytes (16 to 256) repeats if it also starts elsewhere in the same or another row, overlaps
    included; all of its places go. NULL counts as empty, texts shorter than ``length`` stay whole, repeated rows repeat
    each other. The rows are stored in ``folder`` under numbers of their own, as keys may be missing or repeated."""
    if not 2 * GRAM <= length <= 256:
        raise ValueError(f"passages must have {2 * GRAM} to 256 bytes, not {length}")
    spark = docs.sparkSession
    stored = _stored(docs.select(F.struct(*[F.col(c) for c in docs.columns if c not in ("kept", "removed")]).alias("doc"),
                                 *([F.col(text).alias("text")] if text in ("kept", "removed") else [])), f"{folder}/rows")
    body = F.encode(F.coalesce(F.col("text" if text in ("kept", "removed") else f"doc.{text}"), F.lit("")), "UTF-8")
    texts = stored.select("row", body.alias("text")).where(F.octet_length("text") >= length)
    _anchor_rows(texts, length).write.parquet(f"{folder}/anchors", compression="zstd")
    listed = spark.read.parquet(f"{folder}/anchors")
    listed.groupBy("core", "stretch").agg(F.count(F.lit(1)).alias("places"), F.first("row").alias("row"), F.first("place").alias("place")).write.parquet(
        f"{folder}/stretches", compression="zstd")
    stretches = spark.read.parquet(f"{folder}/stretches")  # both sides of the next join are then plain shuffles, which Spark splits where skewed
    whole = listed.join(stretches.where("places > 1").select("core", "stretch"), ["core", "stretch"], "left_semi").select(
        "row", *[c.alias(name) for name, c in zip(("low", "high"), _placed(F.col("place"))[1:])])
    whole.write.parquet(f"{folder}/whole", compression="zstd")
    _parted(texts, stretches, length).write.parquet(f"{folder}/parted", compression="zstd")
    small, repeated = _small_groups(spark.read.parquet(f"{folder}/parted"), folder, length)
    starts = spark.read.parquet(f"{folder}/whole").union(_compared(small, length)).union(repeated)
    by_row = starts.groupBy("row").agg(F.collect_list(F.shiftleft("low", 32).bitwiseOR(F.col("high"))).alias("starts"))

    @F.arrow_udf("struct<kept: binary, removed: array<struct<begin: long, end: long>>>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, removed = [], []
        for value, ranges in zip(texts, starts):
            body, runs = value.as_py(), _merged(ranges.as_py(), length).tolist() if ranges.is_valid else []
            edges = [0, *(edge for run in runs for edge in run), len(body)]
            kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"begin": a, "end": b} for a, b in runs])
        runs = pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), runs], ["kept", "removed"])

    return stored.join(by_row, "row", "left").select("doc", cut(body, "starts").alias("cut")).select("doc.*", "cut.kept", "cut.removed")
