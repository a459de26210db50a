"""Token ids in files, with constant-time access by document key.

A store is a folder with two Parquet tables. ``payload`` has one row for each shard: the ids of consecutive documents,
end to end, as raw bytes. ``index`` has one row for each bucket of keys: a minimal perfect hash that gives every key a
slot of its own without storing the keys, and for each slot a fingerprint of its key, the shard, and the offset there.

Files are written and read by Spark alone, so a store can be in any file system that Spark reaches.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

#: Ids from which a shard is closed; a longer document has a shard of its own.
SHARD_IDS = 1 << 20
#: Keys in a bucket of the index, about.
BUCKET_KEYS = 50_000
#: Texts that are encoded together.
TEXTS_AT_ONCE = 1024
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 1_500_000


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins words over white space.

    Texts are cut at spaces and line feeds, each distinct word goes through the tokenizer once, and the ids of a text are
    those of its words in order. Text that looks like a special token is ordinary text."""

    #: Stands between words that are encoded together; a token of its own.
    MARK = "\x01"

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._mark, = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        suffix = json.loads(content)["model"].get("end_of_word_suffix")
        #: Tokens that only stand at the end of a run of letters, if the vocabulary has such. Words of letters need no mark.
        self._ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._points = {point: self._ids(point).tobytes() for point in ",."}
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.width)

    def _stem(self, word: str) -> tuple[str, bytes]:
        """A word without a comma or full stop behind it, in lower case if that is sure to be the tokenizer's, and the ids of
        what was taken off."""
        point = self._points.get(word[-1:], b"")
        if point and not word[:-1].lower().isalpha():
            return word, b""
        word = word[:-1] if point else word
        return word.lower() if word.isascii() else word, point

    def _learn(self, words: set[str]) -> None:
        stems = {word: self._stem(word) for word in words}
        new = {stem for stem, _ in stems.values()}.difference(self._words)
        letters = [word for word in new if word.lower().isalpha()] if self._ends.any() else []
        new.difference_update(letters)
        for word in [word for word in new if self.MARK in word]:
            self._words[word] = self._ids(word).tobytes()
            new.remove(word)
        ids = self._ids(" ".join(letters))
        self._keep(letters, ids, np.flatnonzero(self._ends[ids]) + 1, 0)
        ids = self._ids("".join(f"{word} {self.MARK} " for word in new))
        self._keep(new, ids, np.flatnonzero(ids == self._mark), 1)
        self._words.update({word: self._words[stem] + point for word, (stem, point) in stems.items() if stem != word})

    def _keep(self, words: Iterable[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Remember the ids of words that were encoded together: where each ends, and how many ids stand before the next."""
        raw, size = ids.tobytes(), self.width.itemsize
        begins = np.append(0, ends[:-1] + gap) * size
        self._words.update(zip(words, [raw[a:b] for a, b in zip(begins.tolist(), (ends * size).tolist())]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as raw integers of ``width``."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        self._learn(set().union(*split).difference(self._words))
        return [b"".join(map(self._words.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file; a worker keeps it, with all it remembers, from task to task."""
    with open(path, encoding="utf-8") as file:
        return WordTokenizer(file.read())


def _key_hashes(key: str, copy: str) -> list[Column]:
    """128 bits that stand for a document: its key, and its number among documents of that key."""
    return [F.xxhash64(key, copy).alias("h1"), F.xxhash64(copy, key, F.lit("second")).alias("h2")]


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every document: raw integers of the tokenizer's width, ``end_id`` behind them."""
    picked = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], tokenizer.width).tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = pa.array([ids + end for ids in tokenizer.encode(part["text"].to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return picked.mapInArrow(encoded, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary")


def write_payload(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents in ascending order of their keys, each followed by ``end_id``.

    Texts are encoded where they are read; only their ids, stored under ``folder`` too, are sorted."""
    encode_documents(docs, tokenizer_path, end_id, key, text).write.parquet(f"{folder}/encoded", compression="zstd")
    ordered = docs.sparkSession.read.parquet(f"{folder}/encoded").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    key_type = pa.from_numpy_dtype("int64") if ordered.schema["doc_id"].dataType.typeName() == "long" else None
    width = word_tokenizer(tokenizer_path).width.itemsize

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        keys, parts, held = [], [], 0

        def shard() -> pa.RecordBatch:
            lengths = pa.array([[len(part) // width for part in parts]], pa.list_(pa.int32()))
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([held // width]), pa.array([width], pa.int32()),
                                               pa.array([keys], pa.list_(key_type) if key_type else None), lengths, pa.array([b"".join(parts)])],
                                              ["shard", "n_ids", "width", "keys", "lengths", "payload"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                keys.append(doc_id)
                parts.append(ids)
                held += len(ids)
                if held >= SHARD_IDS * width:
                    yield shard()
                    number, keys, parts, held = number + 1, [], [], 0
        if keys:
            yield shard()

    kind = ordered.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(packed, f"shard long, n_ids long, width int, keys array<{kind}>, lengths array<int>, payload binary").write.parquet(f"{folder}/payload", compression="zstd")


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    """Places of keys in a level of the hash: other ones in every level."""
    mixed = (h1.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9) + h2.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build_hash(h1: np.ndarray, h2: np.ndarray) -> tuple[list[int], bytes, np.ndarray]:
    """A minimal perfect hash: sizes of its levels, their bits, and the slot of every key.

    Keys that are alone at their place in a level are settled by a set bit there; the rest go on to the next. A key's
    slot is the number of set bits before its own."""
    sizes, levels, slots = [], [], np.empty(len(h1), np.int64)
    left, settled = np.arange(len(h1)), 0
    while len(left):
        size = max(8, len(left) * 3 // 2)
        at = _positions(h1[left], h2[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        ranks = np.cumsum(alone) - 1
        slots[left[alone[at]]] = settled + ranks[at[alone[at]]]
        settled += int(alone.sum())
        left = left[~alone[at]]
        sizes.append(size)
        levels.append(alone)
    return sizes, np.packbits(np.concatenate(levels) if levels else np.zeros(0, bool)).tobytes(), slots


def find_slots(h1: np.ndarray, h2: np.ndarray, sizes: list[int], bits: bytes) -> np.ndarray:
    """The slot of every key; -1 for those that no level settles."""
    flags = np.unpackbits(np.frombuffer(bits, np.uint8))[: sum(sizes)].astype(bool)
    ranks, slots, first = np.cumsum(flags) - 1, np.full(len(h1), -1), 0
    left = np.arange(len(h1))
    for level, size in enumerate(sizes):
        at = first + _positions(h1[left], h2[left], level, size)
        slots[left[flags[at]]] = ranks[at[flags[at]]]
        left = left[~flags[at]]
        first += size
    return slots


def write_index(spark: SparkSession, folder: str) -> None:
    """Build the index of a written payload: a perfect hash for each bucket of keys."""
    shards = spark.read.parquet(f"{folder}/payload").select("shard", "keys", "lengths")
    documents = shards.agg(F.sum(F.size("keys"))).first()[0] or 0
    offsets = F.transform("lengths", lambda n, i: n)
    entries = shards.select("shard", F.posexplode(F.arrays_zip("keys", offsets.alias("length"))).alias("place", "entry")).select(
        "shard", "place", F.col("entry.keys").alias("doc_id"), F.col("entry.length").alias("length"))
    in_shard = Window.partitionBy("shard").orderBy("place")
    entries = entries.withColumn("offset", F.sum("length").over(in_shard) - F.col("length"))
    entries = entries.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("shard", "place")))
    buckets = max(1, -(-documents // BUCKET_KEYS))
    hashed = entries.select(*_key_hashes("doc_id", "copy"), "shard", "offset").withColumn("bucket", F.pmod("h1", F.lit(buckets)))

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        h1, h2 = rows["h1"].to_numpy(), rows["h2"].to_numpy()
        sizes, bits, slots = build_hash(h1, h2)
        order = np.argsort(slots)
        return pd.DataFrame({"buckets": [buckets], "bucket": [rows["bucket"].iloc[0]], "sizes": [sizes], "bits": [bits],
                             "fingerprints": [(h2[order] & 0xFFFFFFFF).astype("<u4").tobytes()],
                             "shards": [rows["shard"].to_numpy()[order].astype("<i8").tobytes()],
                             "offsets": [rows["offset"].to_numpy()[order].astype("<i8").tobytes()]})

    hashed.groupBy("bucket").applyInPandas(
        built, "buckets long, bucket long, sizes array<long>, bits binary, fingerprints binary, shards binary, offsets binary").write.parquet(f"{folder}/index")


def locate(spark: SparkSession, folder: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Where the documents of ``keys`` are: ``doc_id``, ``shard`` and ``offset``. A key that occurs n times finds the
    first n documents of that key. Keys that the store does not have are left out, as far as fingerprints tell."""
    index = spark.read.parquet(f"{folder}/index")
    buckets = index.agg(F.max("buckets")).first()[0] or 1
    counted = keys.groupBy(F.col(key).alias("doc_id")).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    wanted = counted.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    wanted = wanted.select("doc_id", *_key_hashes("doc_id", "copy")).withColumn("bucket", F.pmod("h1", F.lit(buckets)))
    kind = wanted.schema["doc_id"].dataType.simpleString()

    def found(keys: pa.Table, index: pa.Table) -> pa.Table:
        if not keys.num_rows or not index.num_rows:
            return pa.table({"doc_id": keys["doc_id"].slice(0, 0), "shard": pa.array([], pa.int64()), "offset": pa.array([], pa.int64())})
        row = index.to_pylist()[0]
        h1, h2 = keys["h1"].to_numpy(), keys["h2"].to_numpy()
        slots = find_slots(h1, h2, row["sizes"], row["bits"])
        known = (slots >= 0) & (np.frombuffer(row["fingerprints"], "<u4")[slots] == (h2 & 0xFFFFFFFF))
        return pa.table({"doc_id": keys["doc_id"].filter(pa.array(known)), "shard": np.frombuffer(row["shards"], "<i8")[slots[known]],
                         "offset": np.frombuffer(row["offsets"], "<i8")[slots[known]]})

    return wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(found, f"doc_id {kind}, shard long, offset long")


def read_payload(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents by their places: ``shard``, ``offset`` and ``ids`` (little-endian unsigned 32-bit)."""
    rows = spark.read.parquet(f"{folder}/payload").select("shard", "width", "lengths", "payload")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch["payload"][row].as_buffer(), f"<u{batch['width'][row].as_py()}").astype("<u4")
                ends = np.cumsum(batch["lengths"][row].values.to_numpy(), dtype=np.int64)
                starts = np.append(0, ends[:-1])
                parts = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ends), batch["shard"][row].as_py())), pa.array(starts), parts], ["shard", "offset", "ids"])

    return rows.mapInArrow(cut, "shard long, offset long, ids binary")


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids before each shard: ``shard`` and ``before``. One row for each million ids, so a single task adds them up."""
    shards = spark.read.parquet(f"{folder}/payload").select("shard", "n_ids")
    return shards.select("shard", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")).alias("before"))


def write_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize all documents into a new store in ``folder``. NULL and empty texts have just the end id; documents that
    share a key, or have none, are all stored."""
    write_payload(docs, folder, tokenizer_path, end_id, key, text)
    write_index(docs.sparkSession, folder)
