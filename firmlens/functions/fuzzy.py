"""String similarity scores for fuzzy joins, evaluated on candidate pairs in Arrow batches.

``ratio(a, b) = 200 * L / (|a| + |b|)`` where ``L`` is the length of the longest common subsequence
(100 when both are empty). ``partial_ratio`` is the best ``ratio`` of the shorter string against any window
of the longer one of the same length, and against prefixes and suffixes shorter than it.
``token_set_ratio`` compares the sorted common tokens and each side's sorted remainder.

The longest common subsequence uses the bit-parallel recurrence of Allison and Dix (1986) / Hyyrö (2004):
one pass over ``b`` with a few integer operations per character, so a pair costs ``O(|b|)`` big-integer
steps instead of a ``|a| x |b|`` table. These scorers run only on the candidate pairs that the joins in
``firmlens.operators.matching`` generate, never on a cross product.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def partial_ratio(a: str, b: str, floor: float = 0.0) -> float:
    """Best window ratio; windows whose upper bound cannot beat ``max(best, floor)`` are skipped, so the
    result is exact whenever it exceeds ``floor``."""
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    n, m = len(s), len(t)
    if n == 0:
        return 100.0
    best = 0.0
    bound_all = lcs_length(s, t)
    for k in range(n - 1, 0, -1):
        # prefixes and suffixes of t shorter than s: L <= min(k, bound_all)
        if 200.0 * min(k, bound_all) / (n + k) <= max(best, floor):
            continue
        for piece in (t[:k], t[m - k:]):
            best = max(best, 200.0 * lcs_length(s, piece) / (n + k))
    if 100.0 * bound_all / n > max(best, floor):
        for j in range(m - n + 1):
            score = 100.0 * lcs_length(s, t[j:j + n]) / n
            if score > best:
                best = score
                if best >= 100.0:
                    break
    return best


def token_set_ratio(a: str, b: str) -> float:
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    common = sorted(ta & tb)
    if common and (ta <= tb or tb <= ta):
        return 100.0
    base = " ".join(common)
    ra = " ".join(sorted(ta - tb))
    rb = " ".join(sorted(tb - ta))
    sa = (base + " " + ra).strip()
    sb = (base + " " + rb).strip()
    candidates = [ratio(sa, sb)]
    if base:
        candidates += [ratio(base, sa), ratio(base, sb)]
    return max(candidates)


def _pairwise(fn, a: pd.Series, b: pd.Series) -> pd.Series:
    out = [None if (x is None or y is None) else float(fn(x, y)) for x, y in zip(a, b)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return _pairwise(ratio, a, b)


@F.pandas_udf(T.DoubleType())
def partial_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return _pairwise(partial_ratio, a, b)


@F.pandas_udf(T.DoubleType())
def token_set_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return _pairwise(token_set_ratio, a, b)


def partial_ratio_above(floor: float):
    """A ``partial_ratio`` column function that is exact for scores above ``floor`` and skips windows that
    cannot reach it."""
    @F.pandas_udf(T.DoubleType())
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        return _pairwise(lambda x, y: partial_ratio(x, y, floor), a, b)
    return score


@F.pandas_udf(T.IntegerType())
def lcs_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    out = [None if (x is None or y is None) else lcs_length(x, y) for x, y in zip(a, b)]
    return pd.Series(out, dtype="Int32")
