"""Quality scores of documents, learned by ranking pairs.

A good and a bad document make a pair in which the first should win (Bradley-Terry): the chance that it does is the
logistic function of the difference of their scores. Scores are weighted sums of a text's surface features, so fitting
is a logistic regression on differences of features. It takes every pair of a good and a bad labelled document: documents
of nearly equal score meet the others together, so the work grows with the documents and not with the pairs. The cut
between good and bad is a quantile of the scores of all labelled documents: as many lie below it as there are bad ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.session import materialize

#: What all pairs together weigh against the penalty on large weights, however many there are.
PAIRS = 60_000
#: Documents whose scores are this close meet the others together. What this changes in the weights grows with its square.
STEP = 1 / 32
#: The score at the cut between good and bad.
CUT = 0.3

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b"|", b"#$%&*@^~<>{}[]\\=+_/", b".,;:?'\"()-", b" ", b"\n"]
_COUNTED = np.zeros((256, len(_CLASSES)))
for _column, _bytes in enumerate(_CLASSES):
    _COUNTED[list(_bytes), _column] = 1


def features(text: bytes) -> np.ndarray:
    """Surface features of a whole UTF-8 text: square roots of the shares of character classes, of words that repeat
    the one before and of distinct words, and the mean length of words. An empty text has zeros."""
    if not text:
        return np.zeros(len(_CLASSES) + 3)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _COUNTED / len(text)
    words = text.split()
    n = max(1, len(words))
    repeats = sum(map(eq, words, words[1:])) / n
    return np.sqrt(np.append(shares, [repeats, len(set(words)) / n, min(len(text) / n, 50) / 50]))


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the weighted sum at the cut."""

    weights: tuple[float, ...]
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; those at the cut get ``CUT``."""
        above = rows @ np.array(self.weights) - self.cut + math.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def _added(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the rows with the same key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[starts], np.add.reduceat(sums[order], starts) if len(keys) else sums


def step_sums(rows: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For good and bad rows of each step of the score: a key, odd if good, and the sum of the products of any two of the
    features and a leading 1, which holds the number of rows and the sums of the features too."""
    extended = np.column_stack([np.ones(len(rows)), rows])
    first, second = np.triu_indices(extended.shape[1])
    return _added(np.floor(rows @ weights / STEP).astype(np.int64) * 2 + good, extended[:, first] * extended[:, second])


def _fit(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], middle: Callable[[np.ndarray, int], float], pairs: int,
         penalty: float, width: int) -> Ranking:
    """Learn from ``step_sums`` of all rows for given weights, and from the middle between the n-th lowest score and the next."""
    weights, spread = np.zeros(width), None
    pair = np.zeros((width + 1, width + 1), int)
    pair[np.triu_indices(width + 1)] = np.arange((width + 1) * (width + 2) // 2)
    pair = np.maximum(pair, pair.T)
    for _ in range(30):  # Newton's method
        keys, products = sums(weights)
        products = products[:, pair]
        (n_good, good, good_products), (n_bad, bad, bad_products) = (
            (part[:, 0, 0], part[:, 0, 1:], part[:, 1:, 1:]) for part in (products[keys % 2 == 1], products[keys % 2 == 0]))
        if not len(n_good) or not len(n_bad):
            return Ranking((0.0,) * width, math.log(CUT / (1 - CUT)))
        if spread is None:
            total = products.sum(axis=0)
            spread = np.sqrt(np.maximum(np.diag(total)[1:] / total[0, 0] - (total[0, 1:] / total[0, 0]) ** 2, 0)) + 1e-6
        good_score, bad_score = good @ weights / n_good, bad @ weights / n_bad
        ahead = good_score[:, None] - bad_score
        lose = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
        unsure = lose * (1 - lose)
        share = pairs / (n_good.sum() * n_bad.sum())
        # Within a step, features of rows above its mean score count less for good rows and more for bad ones.
        good_slope, bad_slope = good_products @ weights - good_score[:, None] * good, bad_products @ weights - bad_score[:, None] * bad
        gradient = share * ((lose @ n_bad) @ good - (n_good @ lose) @ bad - (unsure @ n_bad) @ good_slope - (n_good @ unsure) @ bad_slope)
        crossed = good.T @ unsure @ bad
        curvature = share * (np.tensordot(unsure @ n_bad, good_products, 1) + np.tensordot(n_good @ unsure, bad_products, 1) - crossed - crossed.T)
        # The penalty is on weights of features that are divided by their spread.
        step = np.linalg.solve(curvature * np.outer(1 / spread, 1 / spread) + penalty * np.eye(width),
                               gradient / spread - penalty * weights * spread)
        weights = weights + step / spread
        if np.abs(step).max() < 1e-4:
            break
    return Ranking(tuple(weights.tolist()), middle(weights, int(n_bad.sum())))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1.0) -> Ranking:
    """Learn from feature rows in memory and whether each is good. Without both kinds every score is 0.5."""
    return _fit(lambda weights: step_sums(rows, good, weights), lambda weights, n: float(np.sort(rows @ weights)[n - 1:n + 1].mean()),
                pairs, penalty, rows.shape[1])


def text_features(text: Column) -> Column:
    """``features`` of a text column, NULL counting as empty."""

    @F.pandas_udf("array<double>")
    def computed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(features)

    return computed(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def _all_sums(labelled: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``step_sums`` of a table: every task adds up its own rows, then Spark adds up those of each step."""
    names = [f"sum{i}" for i in range((len(weights) + 1) * (len(weights) + 2) // 2)]

    def of_rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, sums = np.zeros(0, np.int64), np.zeros((0, len(names)))
        for part in parts:
            if len(part):
                more, added = step_sums(np.stack(part["features"]), part["good"].to_numpy(bool), weights)
                keys, sums = _added(np.append(keys, more), np.concatenate([sums, added]))
        yield pd.DataFrame(sums, columns=names).assign(step=keys)

    found = labelled.mapInPandas(of_rows, ", ".join(f"{name} double" for name in names) + ", step long").groupBy("step").sum(*names).toPandas()
    return found.pop("step").to_numpy(np.int64), found.to_numpy(float)


def _middle(scores: DataFrame, n: int) -> float:
    """The middle between the ``n``-th lowest ``score`` and the next, found by counting in ever finer parts."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low < high:
        part = F.floor((F.col("score") - low) / (high - low) * 1000)
        parts = (scores.where(F.col("score").between(low, high)).groupBy(part.alias("part"))
                 .agg(F.count("score").alias("rows"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy("part").collect())
        for place, found in enumerate(parts):
            if n == found["rows"]:
                return (found["high"] + parts[place + 1]["low"]) / 2
            if n < found["rows"]:
                low, high = found["low"], found["high"]
                break
            n -= found["rows"]
    return low


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Ranking:
    """Learn from all documents that ``labels`` names (1 good, 0 bad; others and NULL are left out). Their features stay
    in Spark; sums for each step of the score reach the driver."""
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), (F.col(label) == 1).alias("good"))
    # Features are taken before the join, so that it moves a few numbers for each document and no texts.
    labelled = materialize(docs.select(F.col(key).alias("_key"), text_features(F.col(text)).alias("features")).join(usable, "_key").select("good", "features"))

    def middle(weights: np.ndarray, n: int) -> float:
        return _middle(labelled.select(sum(F.col("features")[i] * weight for i, weight in enumerate(weights.tolist())).alias("score")), n)

    ranking = _fit(lambda weights: _all_sums(labelled, weights), middle, PAIRS, 1.0, len(features(b"")))
    labelled.unpersist()
    return ranking


def score(text: Column, ranking: Ranking) -> Column:
    """Score of a text column from 0 (bad) to 1 (good); from ``CUT`` on a text counts as good."""

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(ranking.score(np.stack([features(value) for value in part])) if len(part) else [], dtype="float64")

    return scored(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
