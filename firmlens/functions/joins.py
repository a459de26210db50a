"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Bytes of text that a table may hold to be broadcast.
MAX_BROADCAST_BYTES = 256 << 20


def bounded_broadcast(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only after measuring it: within ``max_rows`` and ``max_bytes`` it is hinted for a broadcast hash join,
    beyond that it is returned as is and the join shuffles both sides (sort-merge, with skew splitting).

    Meant for lookup tables whose size is fixed by the domain (region codes, registries, vocabularies),
    never for tables that grow with the data."""
    cells = F.concat_ws("", *[F.col(c).cast("string") for c in df.columns])
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(cells)), F.lit(0))).first()
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df


def left_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, skip_blank: bool = False) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key``, where rows that cannot match (NULL key,
    or blank when ``skip_blank``) do not share one join key.

    Such rows would otherwise all hash to one shuffle partition: when a large share of a table has no key
    (no address, no description, no website), one task would carry all of them. They get a key of their
    own instead, derived from the row's content (deterministic, so a retried task reproduces it), which no
    right-side key can equal; the right side's columns come back NULL for them."""
    key = F.col(left_key)
    usable = key.isNotNull() & (key != F.lit("")) if skip_blank else key.isNotNull()
    own = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in left.columns]).cast("string"))
    keyed = left.withColumn("_lookup_key", F.when(usable, key.cast("string")).otherwise(own))
    cond = (keyed["_lookup_key"] == right[right_key]) & usable
    return keyed.join(right, cond, "left").drop("_lookup_key")
