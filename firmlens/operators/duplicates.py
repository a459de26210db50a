"""Firms that are stored under several record ids, and groups of linked rows in general."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions import text as tx
from firmlens.operators import cleaning
from firmlens.session import materialize


def components(edges: DataFrame, most_rounds: int = 100) -> DataFrame:
    """The smallest node that each node of ``edges`` (``u``, ``v``) can reach, as ``node`` and ``root``.

    Every round ties the larger neighbours of a node to its smallest one, then the smaller ones too; chains shrink by a
    factor each round, until every node is tied to its root. The rounds' results go to the shared checkpoint folder."""
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct())
    before = None
    for _ in range(most_rounds):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("edge"))
        edges = materialize(small.select("edge.u", "edge.v").where("u != v").distinct())
        state = tuple(edges.agg(F.count(F.lit(1)), F.countDistinct("u"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first())
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
    raise RuntimeError(f"groups are not settled after {most_rounds} rounds")


def _folded(c: Column) -> Column:
    """Lower case, trimmed, white space runs as one space; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " ")), F.lit(""))


def duplicate_firms(firms: DataFrame) -> DataFrame:
    """Groups of firms with the same name, legal forms aside, that also share a profile or a website host.

    Every firm is tied to the smallest id that has its name and profile, and to the smallest with its name and host, so a
    name that a third of all firms carry gives no more than two links a firm."""
    name = _folded(cleaning.name_without_legal_tokens(F.col("startup_name")))
    keys = F.array(F.struct(F.lit("profile").alias("kind"), _folded(cleaning.profile_key(F.col("startup_linkedin_url"))).alias("value")),
                   F.struct(F.lit("host").alias("kind"), _folded(cleaning.site_host(F.col("startup_website_merged"))).alias("value")))
    keyed = firms.select("record_id", name.alias("name"), F.inline(keys)).where("name IS NOT NULL AND value IS NOT NULL")
    first = keyed.groupBy("name", "kind", "value").agg(F.min("record_id").alias("u"), F.max("record_id").alias("_last")).where("u != _last").drop("_last")
    linked = components(keyed.join(first, ["name", "kind", "value"]).select("u", F.col("record_id").alias("v")))
    groups = linked.select("node", "root").union(linked.select("root", "root").distinct())
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n_firms"))
    return groups.join(sizes, "root").select(F.col("node").alias("record_id"), F.col("root").alias("group_id"), "n_firms")
