"""Quality ranking: accuracy on documents that it did not learn from, odd input."""

import os

import numpy as np
from pyspark.sql import functions as F

from firmlens.llm import jobs, quality

from .rows import ODD_TEXTS, collected, documents


def test_held_out_accuracy(spark, sf_dir):
    scored = jobs.score_quality(spark, sf_dir)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    assert scored.count() == spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).count()


def test_cut_is_the_share_of_bad_rows():
    rng = np.random.default_rng(0)
    rows, good = rng.random((400, 3)), rng.random(400) < 0.7
    rows[:, 0] += good
    ranking = quality.fit(rows, good, pairs=5000)
    assert abs((ranking.score(rows) >= quality.CUT).mean() - good.mean()) < 0.01
    assert ranking.weights[0] > 3 * max(abs(w) for w in ranking.weights[1:])


def test_every_pair_counts():
    rng = np.random.default_rng(2)
    rows, good = rng.random((150, 3)), rng.random(150) < 0.6
    rows[:, 0] += good * 0.3
    weights = np.array(quality.fit(rows, good, pairs=5000).weights)
    difference = (rows[good][:, None] - rows[~good]).reshape(-1, 3)
    lose = 1 / (1 + np.exp(difference @ weights))
    slope = 5000 * (lose @ difference) / len(difference) - weights * rows.std(axis=0) ** 2
    assert np.abs(slope).max() < 0.05, "no other weights suit all pairs better"


def test_all_labels_are_learned_from(spark):
    # Texts and labels are made up for the test.
    texts = F.concat_ws(" ", F.sha2(F.col("doc_id").cast("string"), 256), F.when(F.col("doc_id") % 3 > 0, "Some words, and more."), F.repeat(F.lit("! "), (F.col("doc_id") % 7).cast("int")))
    docs = spark.range(24_000).withColumnRenamed("id", "doc_id").withColumn("text", texts)
    labels = docs.select("doc_id", (F.xxhash64("doc_id") % 10 + F.col("doc_id") % 3 * 4 > 1).cast("int").alias("quality"))
    rows = docs.join(labels, "doc_id").select("quality", quality.text_features(F.col("text")).alias("features")).toPandas()
    expected = quality.fit(np.stack(rows["features"]), rows["quality"].to_numpy() == 1)
    learned = quality.learn(docs, labels)
    assert np.allclose(learned.weights, expected.weights, rtol=1e-6, atol=1e-6) and abs(learned.cut - expected.cut) < 1e-6


def test_middle_of_neighbouring_scores(spark):
    values = [0.5, -3.0, 0.5, 0.5, 1e-9, 2e-9, 1e6, 7.0]
    scores = spark.createDataFrame([(value,) for value in values], "score double")
    for n in range(1, len(values)):
        assert quality._middle(scores, n) == np.mean(sorted(values)[n - 1:n + 1])


def test_odd_texts_and_missing_labels_get_a_score(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(1, 0), (4, 1), (5, None), (None, 1), (9, 1), (10, 0), (10, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        ranking = quality.learn(docs, known)
        rows = collected(docs.select("doc_id", quality.score(docs.text, ranking).alias("score")))
        assert len(rows) == len(ODD_TEXTS) and all(0 <= row["score"] <= 1 for row in rows.values())
    assert docs.limit(0).select(quality.score(docs.text, ranking)).count() == 0
