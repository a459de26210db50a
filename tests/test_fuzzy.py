"""Similarity scores against brute-force definitions, and the blocked similarity join against a full
comparison of every pair."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from firmlens.functions.fuzzy import lcs_length, partial_ratio, ratio, token_set_ratio
from firmlens.operators.matching import partner_lengths, similarity_join

TEXT = st.text(alphabet="abcdeäß ", max_size=12)


def lcs_table(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def partial_ratio_brute(a: str, b: str) -> float:
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    if not s:
        return 100.0
    windows = [t[j:j + len(s)] for j in range(len(t) - len(s) + 1)]
    windows += [t[:k] for k in range(1, len(s))] + [t[len(t) - k:] for k in range(1, len(s))]
    return max(ratio(s, w) for w in windows)


@settings(max_examples=300, deadline=None)
@given(TEXT, TEXT)
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_table(a, b)


@settings(max_examples=300, deadline=None)
@given(TEXT, TEXT)
def test_partial_ratio_matches_every_window(a, b):
    assert abs(partial_ratio(a, b) - partial_ratio_brute(a, b)) < 1e-9


def test_partial_ratio_with_floor_is_exact_above_it():
    pairs = [("acme", "acme gmbh"), ("nequi systems", "nequi"), ("abc", "xyz"), ("tinka", "tinka ventures")]
    for a, b in pairs:
        full = partial_ratio_brute(a, b)
        if full > 90:
            assert abs(partial_ratio(a, b, 90.0) - full) < 1e-9


def test_token_set_ratio_subsets_score_full():
    assert token_set_ratio("product owner", "owner") == 100.0
    assert token_set_ratio("chief executive officer", "chief executive officer") == 100.0
    assert token_set_ratio("", "ceo") == 0.0


def test_similarity_join_equals_all_pairs(spark):
    # Made-up institution names for the test, with near copies and very short strings.
    left = ["TU Berlin", "TU Berlinn", "Uni Bonn", "ab", "a", "", "Hochschule München", "Hochschule Munchen",
            "ETH Zürich", "EPFL"]
    right = ["TU Berlin", "Universität Bonn", "ab", "b", "Hochschule München", "ETH Zurich", "EPF", "ETH Zürich"]
    for threshold in (85.0, 96.0, 60.0):
        got = {(r["ltext"], r["rtext"]) for r in similarity_join(
            spark.createDataFrame(list(enumerate(left)), "lid long, ltext string"),
            spark.createDataFrame(list(enumerate(right)), "rid long, rtext string"), threshold).collect()}
        want = {(a, b) for a, b in itertools.product(left, right) if ratio(a, b) > threshold}
        assert got == want, threshold


def test_partner_lengths_match_the_direct_count(spark):
    lengths = spark.createDataFrame([(n,) for n in range(121)], "n int")
    for threshold in (85.0, 90.0, 96.0, 60.5):
        got = {r["n"]: r[1] for r in lengths.select("n", partner_lengths(lengths["n"], threshold)).collect()}
        assert got == {a: [b for b in range(401) if a == b == 0 or (a + b) * threshold < 200 * min(a, b)] for a in range(121)}, threshold
