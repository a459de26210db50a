"""Ranked search: the documents that fit each query text best by the words they share (BM25 in whole numbers).

Only words of the queries matter, so each document is reduced to its counts of these. Queries and documents are then
matrices over words, and scores their product, computed tile by tile in 64-bit floats. All weights are whole numbers, and
no sum inside a tile reaches 2^53, up to which such floats are exact; tiles are added as 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.session import materialize

#: Characters of queries that are searched for in one pass over the documents; more take more passes.
BLOCK_CHARS = 8_000_000
#: Sizes of the tiles.
DOCS_TILE, ITEMS_TILE, WORDS_TILE = 512, 256, 2048
#: No impact of a word in a document reaches this.
IMPACT = 1_000_000
#: The most that a weight may be in one product, so that a tile's sums stay below 2^53.
WEIGHT = 2**53 // IMPACT // WORDS_TILE
#: Parts in which the best rows of all tasks are thinned out before one task per query takes the rest.
PARTS = 64

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and digits in a UTF-8 text, A-Z in lower case; everything beyond ASCII counts as a letter."""
    return text.translate(_FOLD).split()


@dataclass(frozen=True)
class Queries:
    """Query texts as counts of words: entries sorted by query."""

    keys: list
    words: dict[bytes, int]
    item: np.ndarray
    word: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, keys: list, texts: list[bytes]) -> Queries:
        words: dict[bytes, int] = {}
        entries = [(i, words.setdefault(term, len(words)), n) for i, text in enumerate(texts) for term, n in Counter(terms(text)).items()]
        item, word, count = np.array(entries, np.int64).reshape(-1, 3).T
        return cls(keys, words, item, word, count)


def query_blocks(items: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """Queries in blocks of about ``BLOCK_CHARS`` characters. Rows that are equal in key and text count once."""
    rows = items.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") > 0).distinct()
    blocks = -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for number in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == number).orderBy("key", "text").collect()
        yield Queries.of([row["key"] for row in block], [row["text"].encode() for row in block])


def count_words(docs: DataFrame, words: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (terms in the text) and parallel lists ``word`` and ``tf``: how often it holds each of ``words``.
    Texts without terms are left out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lengths, word, tf, ends = [], [], [], [], [0]
            for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["text"]):
                split = terms(data.as_py())
                if not split:
                    continue
                found = Counter(map(words.get, split))
                found.pop(None, None)
                keys.append(doc_id)
                lengths.append(len(split))
                word.extend(found.keys())
                tf.extend(found.values())
                ends.append(len(word))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (word, tf)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "word", "tf"])

    picked = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    return picked.mapInArrow(counted, "doc_id long, n long, word array<int>, tf array<int>")


class Scorer:
    """Best documents of each query, kept while tiles of documents pass by."""

    def __init__(self, queries: Queries, holding: np.ndarray, n_docs: int, n_terms: int, k: int):
        """``holding``: for each word, the documents that hold it."""
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        self.n_docs, self.n_terms, self.k = n_docs, n_terms, k
        self.tiles = []
        for first in range(0, len(queries.keys), ITEMS_TILE):
            low, high = np.searchsorted(queries.item, [first, first + ITEMS_TILE])
            word = queries.word[low:high]
            self.tiles.append((queries.item[low:high] - first, word, queries.count[low:high] * weight[word], np.unique(word)))
        self.scores = np.zeros((len(queries.keys), k), np.int64)
        self.docs = np.zeros((len(queries.keys), k), np.int64)

    def add(self, keys: np.ndarray, n: np.ndarray, doc: np.ndarray, word: np.ndarray, tf: np.ndarray) -> None:
        """Take in a tile: keys and lengths of its documents, and its counts of words."""
        length = 25 + 75 * n * self.n_docs // self.n_terms
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
        present = np.unique(word)
        for number, (item, item_word, weight, vocabulary) in enumerate(self.tiles):
            rows = slice(number * ITEMS_TILE, number * ITEMS_TILE + ITEMS_TILE)
            scores = np.zeros((len(self.scores[rows]), len(keys)), np.int64)
            shared = np.intersect1d(vocabulary, present, assume_unique=True)
            for start in range(0, len(shared), WORDS_TILE):
                part = shared[start:start + WORDS_TILE]
                left, right = _dense(part, item_word, item, weight, len(scores)), _dense(part, word, doc, impact, len(keys))
                while left.any():  # more than once only if a query repeats a word very often
                    now = np.minimum(left, WEIGHT)
                    scores += (now.T @ right).astype(np.int64)
                    left -= now
            self._keep(rows, scores, keys)

    def _keep(self, rows: slice, scores: np.ndarray, keys: np.ndarray) -> None:
        """Merge a tile's scores into the best ones. All documents that reach the k-th score are compared, ties included."""
        scores = np.hstack([self.scores[rows], scores])
        docs = np.hstack([self.docs[rows], np.broadcast_to(keys, (len(scores), len(keys)))])
        least = np.maximum(np.partition(scores, -self.k, axis=1)[:, -self.k], 1)
        item, at = np.nonzero(scores >= least[:, None])
        order = np.lexsort((docs[item, at], -scores[item, at], item))
        item, at = item[order], at[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        item, at, place = (values[place < self.k] for values in (item, at, place))
        best, best_docs = np.zeros((2, len(scores), self.k), np.int64)
        best[item, place], best_docs[item, place] = scores[item, at], docs[item, at]
        self.scores[rows], self.docs[rows] = best, best_docs


def _dense(words: np.ndarray, word: np.ndarray, column: np.ndarray, value: np.ndarray, columns: int) -> np.ndarray:
    """The entries of ``words`` (sorted) as a matrix with a row for each."""
    row = np.searchsorted(words, word)
    inside = words[np.minimum(row, len(words) - 1)] == word
    matrix = np.zeros((len(words), columns))
    matrix[row[inside], column[inside]] = value[inside]
    return matrix


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query text: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Equal scores are ranked by ``doc_id``, which must be a whole number; rows without one take no part. Documents that
    share no word with a query, and queries without words, give no row. Statistics of words cover all documents. Repeated
    documents are ranked each; different texts under one ``item_id`` are queries of their own."""
    item_type = items.schema[item_key].dataType.simpleString()
    result = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for queries in query_blocks(items, item_key, item_text):
        counted = materialize(count_words(docs, queries.words, key, text))
        n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        holding = np.zeros(len(queries.words), np.int64)
        for row in counted.select(F.explode("word").alias("word")).groupBy("word").count().collect():
            holding[row["word"]] = row["count"]
        if holding.any():
            result = result.union(_best(counted, queries, holding, n_docs, n_terms, k, item_type))
    return result


def _best(counted: DataFrame, queries: Queries, holding: np.ndarray, n_docs: int, n_terms: int, k: int, item_type: str) -> DataFrame:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(queries, holding, n_docs, n_terms, k)
        for batch in batches:
            for start in range(0, len(batch), DOCS_TILE):
                tile = batch.slice(start, DOCS_TILE)
                sizes = np.diff(tile["word"].offsets.to_numpy())
                scorer.add(tile["doc_id"].to_numpy(), tile["n"].to_numpy(), np.repeat(np.arange(len(tile)), sizes),
                           tile["word"].flatten().to_numpy().astype(np.int64), tile["tf"].flatten().to_numpy().astype(np.int64))
        item, place = np.nonzero(scorer.scores)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(scorer.docs[item, place]), pa.array(scorer.scores[item, place])], ["item", "doc_id", "score"])

    best = counted.mapInArrow(scored, "item long, doc_id long, score long").withColumn("part", F.spark_partition_id() % PARTS)
    order = [F.desc("score"), "doc_id"]
    for group in (["item", "part"], ["item"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    keys = counted.sparkSession.createDataFrame([(i, key) for i, key in enumerate(queries.keys)], f"item long, item_id {item_type}")
    return best.join(F.broadcast(keys), "item").select("item_id", "rank", "doc_id", "score")
