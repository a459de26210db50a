"""Founding teams of firms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def memberships(founders: DataFrame) -> DataFrame:
    """One row per founder and firm that the founder lists, repeats once."""
    return founders.select("founder_record_id", F.explode(F.array_distinct("founder_startups")).alias("record_id")).where("record_id IS NOT NULL")


def startup_teams(firms: DataFrame, members: DataFrame, traits: DataFrame) -> DataFrame:
    """Size and background of each firm's team. ``traits`` has one row per founder: ``founder_record_id``, the flags
    ``profile``, ``serial``, ``phd``, ``abroad`` and ``woman``, and ``work_time`` in years (NULL if unknown)."""
    teams = members.join(traits, "founder_record_id").groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_founders"), F.count_if(F.col("profile")).alias("n_profiles"), F.count_if(F.col("serial")).alias("n_serial"),
        F.count_if(F.col("phd")).alias("n_phd"), F.count_if(F.col("abroad")).alias("n_worked_abroad"), F.count_if(F.col("woman")).alias("n_women"),
        F.avg("work_time").alias("mean_work_time"))
    counts = [c for c in teams.columns if c.startswith("n_")]
    return firms.select("record_id").join(teams, "record_id", "left").select(
        "record_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "mean_work_time")
