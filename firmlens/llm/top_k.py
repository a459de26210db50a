"""Exact top-k search by inner product without random access.

Every dimension of a block of vectors is a sorted list. The lists are read from their best end for the query, all to the
same depth. What has been read gives each vector a lower and an upper bound of its score; once few vectors have an upper
bound that reaches the k-th best lower bound, reading stops, and just those get their final scores.

Queries and candidates are dealt into blocks of a fixed size, and each pair of blocks is one group of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CANDIDATES_IN_BLOCK = 8192
QUERIES_IN_BLOCK = 4096
#: Queries whose bounds are held in memory at once.
AT_ONCE = 256
#: Shares of the lists read before each look at the bounds. The last reads them to their end, where the bounds meet.
DEPTHS = (0.75, 0.875, 0.9375, 1.0)
#: Vectors for each wanted result that may be left for the final scores when reading stops.
LEFT_PER_RESULT = 40


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down. NULL for vectors with NULL or non-finite components, or without any."""
    usable = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """The ``k`` best vectors of a block for every query but the query itself: rows of the query's id and number, id and score.

    ``query_rows`` and ``rows`` name each vector by id and number. All arrays hold integers; equal scores go to the smaller id."""
    order = np.lexsort(rows.T[::-1])
    vectors, rows = vectors[order], rows[order]
    largest = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64  # either holds such sums exactly
    slack = largest * 2.0 ** -40 if largest >= 1 << 53 else 0.0
    lists, read = np.sort(vectors, axis=0), vectors.astype(kind)
    low, high = lists[0].astype(kind), lists[-1].astype(kind)
    bounds = []
    for depth in DEPTHS:
        count = max(1, int(np.ceil(len(rows) * depth)))
        top, bottom = lists[len(rows) - count].astype(kind), lists[count - 1].astype(kind)
        bounds.append(((np.maximum(read, top), np.minimum(read, bottom)),
                       (np.where(read >= top, read, low), np.where(read <= bottom, read, high))))
    for start in range(0, len(query_rows), AT_ONCE):
        open_queries = np.arange(start, min(start + AT_ONCE, len(query_rows)))
        for depth, (above, below) in zip(DEPTHS, bounds):
            part = queries[open_queries].astype(kind)
            up, down = np.maximum(part, 0), np.minimum(part, 0)
            upper, lower = (up @ a.T + down @ b.T for a, b in (above, below))
            own = (query_rows[open_queries][:, None] == rows).all(axis=2)
            upper[own] = lower[own] = -np.inf
            bar = np.partition(lower, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(part), -np.inf)
            left = (upper >= bar[:, None] - slack) & ~own
            done = (left.sum(axis=1) <= k * LEFT_PER_RESULT) | (depth == 1.0)
            for row, query in zip(np.flatnonzero(done), open_queries[done]):
                found = np.flatnonzero(left[row])
                scores = vectors[found] @ queries[query]
                best = np.argsort(-scores, kind="stable")[:k]
                yield np.column_stack([np.broadcast_to(query_rows[query], (len(best), 2)), rows[found[best], 0], scores[best]])
            open_queries = open_queries[~done]
            if not len(open_queries):
                break


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: ``query_id``, ``rank`` from 1, ``vec_id``,
    ``score`` and ``query_number``; all if there are fewer, ties to the smaller ``vec_id``.

    ``is_query`` is a condition on ``vec_id``. Vectors of integers are taken as they are. Rows without a key or a vector
    take no part, and rows that are equal in both count once. Different vectors under one key are candidates, and queries, of
    their own; ``query_number`` tells the latter apart (1 if there is one). Vectors meet those of their length."""
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    rows = rows.distinct().withColumn("dims", F.size("vector")).withColumn(
        "number", F.row_number().over(Window.partitionBy("vec_id").orderBy("vector")).cast("long"))
    queries = rows.where(is_query)
    blocks, query_blocks = (max(1, -(-n // size)) for n, size in ((rows.count(), CANDIDATES_IN_BLOCK), (queries.count(), QUERIES_IN_BLOCK)))
    block_of = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.select("vec_id", "number", "vector", "dims", block_of(query_blocks).alias("query_block"), every(blocks).alias("block"))
    right = rows.select("vec_id", "number", "vector", "dims", every(query_blocks).alias("query_block"), block_of(blocks).alias("block"))

    def searched(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_id", "query_number", "vec_id", "score"]
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        ids = [np.column_stack([t["vec_id"].to_numpy(), t["number"].to_numpy()]) for t in (queries, candidates)]
        values = [t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1) for t in (queries, candidates)]
        found = np.concatenate(list(search_block(values[0], ids[0], values[1], ids[1], k))).astype(np.int64)
        return pa.table({name: found[:, i] for i, name in enumerate(names)})

    group = ["dims", "query_block", "block"]
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(searched, "query_id long, query_number long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query_number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "query_number")
