"""Top-k search against all scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from firmlens.llm import top_k


def expected(rows, k=5):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for query, a in usable.items():
        if query % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable.items() if i != query and len(b) == len(a))[:k]
            result += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(result)


def test_results_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES_IN_BLOCK", 200)
    monkeypatch.setattr(top_k, "QUERIES_IN_BLOCK", 30)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.5).tolist()) for i in range(600)]
    rows += [(600 + i, rows[7][1]) for i in range(60)]  # one vector many times
    rows += [(700, None), (701, []), (710, [None] * 16), (720, [math.nan] * 16), (730, [math.inf] * 16), (None, rows[0][1]), (740, [0.0] * 16),
             (750, [1.0, 2.0]), (751, [3.0, -2.0]), (760, [1e6] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    vectors = frame.select("vec_id", top_k.quantized(frame.embedding).alias("embedding"), "score")
    found = top_k.top_k(vectors.union(vectors), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(row)[:4] for row in found.collect()) == expected(rows)
    assert top_k.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_different_vectors_under_one_id_all_take_part(spark):
    rows = [(10, [1, 0]), (10, [0, 2]), (10, [0, 2]), (11, [3, 1]), (11, [1, 3]), (12, [5, 5])]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.col("vec_id") == 10, k=3)
    assert sorted((r["query_number"], r["rank"], r["vec_id"], r["score"]) for r in found.collect()) == [
        (1, 1, 12, 10), (1, 2, 11, 6), (1, 3, 11, 2), (2, 1, 12, 5), (2, 2, 11, 3), (2, 3, 11, 1)]
