"""Similarity joins on ``ratio`` (longest common subsequence) against a lookup of fixed size.

``ratio(a, b) > t`` bounds the insert/delete distance below ``(1 - t/100)(|a| + |b|)``. So the lengths of a pair lie in a
band, and Spark's own Levenshtein distance, which never exceeds the insert/delete distance, rules out most pairs within it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.fuzzy import ratio_udf

# Lookups are broadcast up to this many bytes of text and keys; larger ones are joined by shuffle.
MAX_LOOKUP_BYTES = 64 << 20


def partner_lengths(length: Column, threshold: float) -> Column:
    """All lengths of texts whose ratio to a text of the given length can exceed ``threshold``.

    The ratio is at most ``200 min(a, b) / (a + b)``. With the threshold as ``p / q`` this bounds ``b`` between
    ``a p / (200 q - p)`` and ``a (200 q - p) / p``, both excluded."""
    t = Fraction(threshold).limit_denominator(10 ** 6)
    p, rest = t.numerator, 200 * t.denominator - t.numerator
    a = length.cast("long")
    low, high = F.floor(a * p / rest) + 1, F.ceil(a * rest / p) - 1
    return F.when(a == 0, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(low, high))


def similarity_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(lid, ltext, rid, rtext, score)`` with ``ratio(ltext, rtext) > threshold``.

    ``left`` has columns ``lid, ltext``; ``right`` has ``rid, rtext`` and is a lookup. Each left text has one row for every
    length that its partners can have and meets the lookup's texts of that length only."""
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = left.where("ltext IS NOT NULL").select("lid", "ltext", F.explode(partner_lengths(F.length("ltext"), threshold)).alias("len"))
    lookup = right.where("rtext IS NOT NULL").select("rid", "rtext", F.length("rtext").cast("long").alias("_len"))
    size = lookup.agg(F.sum(F.octet_length("rtext") + F.octet_length(F.col("rid").cast("string")) + 16)).first()[0]
    if (size or 0) <= MAX_LOOKUP_BYTES:
        lookup = F.broadcast(lookup)
    within = F.levenshtein("ltext", "rtext") * 100 < (F.length("ltext") + F.length("rtext")) * F.lit(100 - threshold)
    near = texts.repartition(parts, "lid", "len").join(lookup, (F.col("len") == F.col("_len")) & within)
    scored = near.withColumn("score", ratio_udf(F.col("ltext"), F.col("rtext")))
    return scored.where(F.col("score") > threshold).select("lid", "ltext", "rid", "rtext", "score")
