"""Toxicity of texts, judged by the labelled texts that are most like them.

Texts are compared by the words that tell toxic labels from others, weighted by how rare they are among all documents
(TF-IDF), by the cosine of the angle between them. Labelled texts lie in an inverted index in blocks; with each word, a
block states its highest weight, so blocks that cannot reach the nearest ones found so far are skipped, and the result is
still exact. The neighbours vote, nearer ones with more weight, and are returned as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that are learned from at most, a random choice by hash.
MOST_LABELLED = 20_000
#: How sure it must be that a word goes with toxic labels: its log-likelihood ratio (20: one word in 100,000 by chance).
SURE = 20.0
#: Different labelled texts that vote.
NEIGHBOURS = 25
#: Labelled texts in a block of the index.
BLOCK = 512
#: Texts with few of the words are often alike; a worker remembers the judgement of so many.
REMEMBERED = 50_000
#: Votes that the share of toxic labels has from the start, so that few or distant neighbours decide little.
PRIOR = 0.5
#: From this score on, a text counts as toxic.
CUT = 0.3

_WORDS = re.compile(r"\w+")


def word_counts(text: str | None) -> Counter[str]:
    return Counter(_WORDS.findall((text or "").lower()))


class Examples:
    """Labelled texts in an inverted index over the words that count, searched by cosine."""

    def __init__(self, idf: dict[str, float], rows: list[tuple[object, dict[str, int], int]], rate: float = 0.5):
        """``rows``: key, counts of the words in ``idf``, and label (1 toxic). Rows with equal counts become one example with
        several votes, under their smallest key. ``rate`` is the share of toxic labels without any rows."""
        self.idf = idf
        alike: dict[tuple, list] = defaultdict(list)
        for key, counts, label in rows:
            alike[tuple(sorted(counts.items()))].append((key, label))
        bare = [label for _, label in alike.pop((), [])]
        overall = sum(label for *_, label in rows) / len(rows) if rows else rate
        self.rate = (sum(bare) + overall) / (len(bare) + 1)
        groups = sorted(alike.items(), key=itemgetter(0))
        self.keys = [min(key for key, _ in members) for _, members in groups]
        self.labelled = np.array([len(members) for _, members in groups], float)
        self.toxic = np.array([sum(label for _, label in members) for _, members in groups], float)
        self.place = {word: i for i, word in enumerate(sorted(idf))}
        entries = np.array([(self.place[word], number, weight) for number, (counts, _) in enumerate(groups)
                            for word, weight in self.vector(dict(counts)).items()]).reshape(-1, 3)
        entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
        word, number = entries[:, 0].astype(int), entries[:, 1].astype(int)
        blocks = len(groups) // BLOCK + 1
        cell = word * blocks + number // BLOCK
        self.inside, self.weight = number % BLOCK, entries[:, 2]
        #: For each word, where its entries of each block start, and the highest weight it has in each.
        self.starts = np.searchsorted(cell, np.arange(len(idf) * blocks + 1)).tolist()
        self.highest = np.zeros(len(idf) * blocks)
        np.maximum.at(self.highest, cell, self.weight)
        self.highest = self.highest.reshape(len(idf), blocks)
        self._judged: dict[tuple, tuple[float, list[dict]]] = {}

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        """TF-IDF weights of length 1."""
        weights = {word: (1 + math.log(n)) * self.idf[word] for word, n in counts.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {word: w / length for word, w in weights.items()}

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine above 0, and these cosines; of equal ones the first in the index.

        Blocks are read from the highest bound down, until no further one can reach the k-th cosine."""
        query = self.vector(counts)
        words = [self.place[word] for word in query]
        weights = list(query.values())
        bounds = np.array(weights) @ self.highest[words]
        blocks = len(bounds)
        found, cosines, least = np.zeros(0, int), np.zeros(0), 1e-12
        for block in np.argsort(-bounds).tolist():
            if bounds[block] < least:
                break
            sums = np.zeros(BLOCK)
            for word, weight in zip(words, weights):
                low, high = self.starts[word * blocks + block], self.starts[word * blocks + block + 1]
                if low < high:
                    sums[self.inside[low:high]] += weight * self.weight[low:high]
            at = np.flatnonzero(sums >= least)
            found, cosines = np.append(found, at + block * BLOCK), np.append(cosines, sums[at])
            if len(found) > k:
                least = np.partition(cosines, -k)[-k] - 1e-9  # sums of floats may differ in the last digits
                kept = cosines >= least
                found, cosines = found[kept], cosines[kept]
        order = np.lexsort((found, -cosines.round(9)))[:k]
        return found[order], np.minimum(cosines[order], 1.0)

    def judge(self, counts: dict[str, int]) -> tuple[float, list[dict]]:
        """Score from 0 to 1 and the neighbours behind it. A text without any of the words gets the share of toxic ones
        among labelled texts without them."""
        if not counts:
            return self.rate, []
        known = tuple(sorted(counts.items()))
        if known not in self._judged:
            if len(self._judged) >= REMEMBERED:
                self._judged.clear()
            found, cosines = self.nearest(counts)
            votes = cosines ** 2
            score = (votes @ self.toxic[found] + PRIOR * self.rate) / (votes @ self.labelled[found] + PRIOR)
            self._judged[known] = float(score), [{"doc_id": self.keys[n], "cosine": float(c)} for n, c in zip(found[:5].tolist(), cosines)]
        return self._judged[known]


def _known_words(text: Column, words: frozenset[str] | None = None) -> Column:
    """Counts of the words in a text column, of all or of the given ones."""

    @F.pandas_udf("map<string,int>")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(lambda text: {w: n for w, n in word_counts(text).items() if words is None or w in words})

    return counted(F.coalesce(text, F.lit("")))


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Examples:
    """Learn from the documents that ``labels`` names (1 toxic, 0 not; others and NULL are left out). At most ``most`` labels
    are used, which bounds what reaches the driver; how rare words are is counted over all documents."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    chosen = usable.orderBy(F.xxhash64("_key"), "_key", "_label").limit(most)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    known = texts.join(F.broadcast(chosen), "_key")
    every, toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("_label"), F.lit(0))).first()
    held = known.select("_label", F.explode(F.map_keys(_known_words(F.col("_text")))).alias("word"))
    held = held.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("_label").alias("t"))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    n, t = F.col("n"), F.col("t")
    ratio = 2 * (part(t, n * toxic / max(every, 1)) + part(n - t, n * (every - toxic) / max(every, 1)))
    words = frozenset(row["word"] for row in held.where((t * every > n * toxic) & (ratio > SURE)).select("word").collect())
    if not words:
        return Examples({}, [], (toxic + 1) / (every + 2))
    counts = texts.select(F.explode(F.map_keys(_known_words(F.col("_text"), words))).alias("word")).groupBy("word").count().collect()
    total = docs.count()
    idf = {row["word"]: math.log((1 + total) / row["count"]) for row in counts}
    rows = known.select("_key", "_label", _known_words(F.col("_text"), words).alias("counts")).collect()
    return Examples(idf, [(row["_key"], row["counts"], row["_label"]) for row in rows])


def score(text: Column, examples: Examples, key_type: str = "long") -> Column:
    """``score`` from 0 to 1 (toxic from ``CUT`` on) and ``evidence``, the nearest labelled documents with their cosines.
    NULL counts as an empty text."""

    @F.pandas_udf(f"score double, evidence array<struct<doc_id:{key_type},cosine:double>>")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = examples.idf.keys()
        for part in texts:
            rows = [examples.judge({w: n for w, n in word_counts(text).items() if w in words}) for text in part]
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    return judged(F.coalesce(text, F.lit("")))
