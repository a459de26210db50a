"""Groups of near copies against a comparison of all pairs."""

import random

import xxhash

from firmlens.llm import simhash

from .rows import ODD_TEXTS, collected, documents


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [word for word in words if word]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum((sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) << bit for bit in range(64))


def plain_groups(values):
    """Smallest index reachable from each, over pairs of at most two differing bits."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 2:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(values))]


def near_copy_texts(rng):
    base = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(400)]
    texts = []
    for _ in range(60):  # each text changes a word of some earlier one
        words = list(rng.choice(texts).split() if texts else base)
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    return texts + texts[:10] + [" ".join(rng.choices(base, k=80)) for _ in range(40)]


def test_groups_match_all_pairs(spark):
    texts = near_copy_texts(random.Random(5)) + ODD_TEXTS + ["İ ÀB c", "WORD"]
    rows = collected(simhash.near_copies(documents(spark, texts)))
    values = [plain_fingerprint(text) for text in texts]
    assert [rows[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == values
    assert [rows[i]["component_id"] for i in range(len(texts))] == plain_groups(values)
    kept = simhash.drop_near_copies(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(plain_groups(values)))


def test_repeated_rows_missing_keys_and_an_empty_table(spark):
    docs = documents(spark, ["one two three four", "five six seven eight nine", None]).select("doc_id", "text")
    keyless = docs.selectExpr("CAST(NULL AS bigint) AS doc_id", "concat(text, ' only here, and more words to it') AS text")
    kept = simhash.drop_near_copies(docs.union(docs).union(keyless)).collect()
    assert sorted((row["doc_id"] is None, row["doc_id"] or 0) for row in kept) == [(False, 0), (False, 1), (False, 2), (True, 0), (True, 0)]
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_chains_of_links_become_one_group(spark):
    rng = random.Random(7)
    links = [(i, i + 1) for i in range(400)] + [(1000, i) for i in range(1001, 1300)] + [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(70)] + [(5, 5)]
    group = {}
    for u, v in links:
        a, b = group.setdefault(u, {u}), group.setdefault(v, {v})
        if a is not b:
            a |= b
            group.update(dict.fromkeys(b, a))
    found = {row["node"]: row["root"] for row in simhash.chains(spark.createDataFrame(links, "u long, v long")).collect()}
    assert set(found) == {node for u, v in links for node in (u, v) if u != v}
    assert all(found[root] == root for root in found.values())
    for node, root in found.items():
        assert {other for other, of in found.items() if of == root} == group[node]
    assert simhash.chains(spark.createDataFrame([], "u long, v long")).count() == 0
