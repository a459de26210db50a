"""Toxicity: accuracy on documents that it did not learn from, the index against all cosines, odd input."""

import os

import numpy as np
from pyspark.sql import functions as F

from firmlens.llm import jobs, toxicity

from .rows import ODD_TEXTS, collected, documents


def test_held_out_accuracy(spark, sf_dir):
    scored = jobs.score_toxicity(spark, os.path.join(os.path.dirname(sf_dir), "sf0.1"))
    labels = jobs.table(spark, os.path.join(os.path.dirname(sf_dir), "sf0.1"), "labels")
    rows = scored.where("held_out").join(labels.where("toxic IS NOT NULL"), "doc_id").select("score", "predicted", "toxic").toPandas()
    assert rows[rows.toxic == 1].predicted.mean() > 0.9
    assert rows[rows.toxic == 0].predicted.mean() < 0.02
    assert abs(rows.score.mean() - rows.toxic.mean()) < 0.03  # calibrated: scores are as high as labels are frequent
    assert scored.count() == 10_000


def test_index_finds_the_nearest_of_all(monkeypatch):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(30)]
    idf = {word: float(rng.random() + 0.1) for word in words}
    draw = lambda: {w: int(rng.integers(1, 4)) for w in rng.choice(words, rng.integers(0, 6), replace=False)}
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    examples = toxicity.Examples(idf, [(i, draw(), int(rng.random() < 0.3)) for i in range(1500)])
    assert len(examples.keys) > 3 * toxicity.BLOCK
    vectors = np.zeros((len(examples.keys), len(words)))
    blocks = examples.highest.shape[1]
    for column, word in enumerate(words):
        for block in range(blocks):
            low, high = (examples.starts[examples.place[word] * blocks + b] for b in (block, block + 1))
            vectors[examples.inside[low:high] + block * toxicity.BLOCK, column] = examples.weight[low:high]
    assert np.allclose((vectors ** 2).sum(axis=1), 1)
    for _ in range(100):
        counts = draw()
        if counts:
            found, cosines = examples.nearest(counts, 7)
            query = examples.vector(counts)
            every = np.sort(vectors @ np.array([query.get(word, 0.0) for word in words]))[::-1]
            assert np.allclose(cosines, every[every > 0][:7])


def test_odd_texts_and_missing_labels(spark):
    texts = ODD_TEXTS + ["you rude fool"] * 20 + ["what a nice day"] * 40  # made up for the test
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int("rude" in (t or ""))) for i, t in enumerate(texts)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    rows = collected(docs.select("doc_id", toxicity.score(F.col("text"), toxicity.learn(docs, labels)).alias("judged")))
    assert all((row["judged"]["score"] >= toxicity.CUT) == ("rude" in (texts[key] or "")) for key, row in rows.items())
    assert [e["doc_id"] for e in rows[len(ODD_TEXTS)]["judged"]["evidence"]] == [len(ODD_TEXTS)]
    for known in (labels.limit(0), labels.where("toxic = 0"), labels.where("toxic = 1")):
        scores = docs.select(toxicity.score(F.col("text"), toxicity.learn(docs, known)).alias("judged")).collect()
        assert len(scores) == len(texts) and all(0 <= row["judged"]["score"] <= 1 for row in scores)
    assert docs.limit(0).select(toxicity.score(F.col("text"), toxicity.learn(docs, labels))).collect() == []
