"""Ranked search: compared with a plain version that scores every document."""

import math
import re
from collections import Counter

import numpy as np

from firmlens.llm import jobs, lexical

from .rows import ODD_TEXTS, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plainly(docs, items, k=10):
    """Item, rank, document and score, from all pairs."""
    docs = [(key, Counter(words), len(words)) for key, text in docs if (words := split(text)) and key is not None]
    n_docs, n_terms = len(docs), sum(n for *_, n in docs)
    holding = Counter(word for _, counts, _ in docs for word in counts)
    rows = []
    for item, text in set(items):
        scores = []
        for key, counts, n in docs:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
                        * (1_000_000_000 * counts[word] // (1000 * counts[word] + 8 * m)) for word, times in Counter(split(text)).items() if counts[word])
            if score > 0:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_tables(spark, sf_dir):
    docs = jobs.table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    items = jobs.table(spark, sf_dir, "benchmark").select("item_id", "text").collect()
    assert found(jobs.search_documents(spark, sf_dir)) == plainly(docs, [tuple(item) for item in items])


def test_odd_texts_ties_and_several_blocks_of_queries(spark, monkeypatch):
    texts = ODD_TEXTS + ["Der Müller mahlt", "der müller mahlt", "der MÜLLER mahlt"] + ["same words here"] * 30 + ["word " * i for i in range(1, 9)]
    items = [(0, "der müller"), (1, "same words"), (1, "word"), (2, None), (3, "..."), (None, "a x"), (5, "absent"), (1, "word"), (6, "word " * 50)]
    docs, queries = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    expected = plainly(enumerate(texts), items)
    assert found(lexical.search(docs, queries)) == expected
    monkeypatch.setattr(lexical, "BLOCK_CHARS", 20)
    assert found(lexical.search(docs, queries)) == expected
    assert lexical.search(docs.limit(0), queries).collect() == [] == lexical.search(docs, queries.limit(0)).collect()


def test_small_tiles_and_words_repeated_beyond_the_exact_range(monkeypatch):
    rng = np.random.default_rng(3)
    words = [f"w{i}".encode() for i in range(40)]
    texts = [b" ".join(rng.choice(words, 30)) for _ in range(7)] + [b"w1 " * 9_100_000]
    queries = lexical.Queries.of(list(range(8)), texts)
    docs = [Counter(rng.choice(len(queries.words), 25).tolist()) for _ in range(50)]
    n, tf = np.full(50, 25), [list(d.values()) for d in docs]
    entries = np.repeat(np.arange(50), [len(t) for t in tf]), np.concatenate([list(d) for d in docs]), np.concatenate(tf)
    holding = np.bincount(entries[1], minlength=len(queries.words))
    for name, size in (("ITEMS_TILE", 3), ("WORDS_TILE", 7)):
        monkeypatch.setattr(lexical, name, size)
    scorer = lexical.Scorer(queries, holding, 50, 50 * 25, 5)
    for start in range(0, 50, 20):
        inside = (entries[0] >= start) & (entries[0] < start + 20)
        scorer.add(np.arange(start, min(start + 20, 50)), n[start:start + 20], entries[0][inside] - start, entries[1][inside], entries[2][inside])
    for item in range(8):
        total = Counter()
        for word, times in zip(queries.word[queries.item == item].tolist(), queries.count[queries.item == item].tolist()):
            weight = math.floor(1000 * math.log(102 / (2 * int(holding[word]) + 1)))
            for doc, counts in enumerate(docs):
                total[doc] += times * weight * (10**9 * counts[word] // (1000 * counts[word] + 8 * 100)) if counts[word] else 0
        best = sorted((-s, d) for d, s in total.items() if s)[:5]
        assert [(-s, d) for s, d in zip(scorer.scores[item].tolist(), scorer.docs[item].tolist()) if s] == best
