"""Snapshot comparison and keyed updates of the firm table.

Snapshots are dated exports of the same table. Comparing two of them is an equi-join on ``record_id``
followed by an unpivot of the tracked columns; merging many is one grouped aggregate that keeps, per column,
the value of the latest snapshot in which it is set.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.joins import bounded_broadcast
from firmlens.operators.validation import imputed_status

# Snapshot dates are broadcast into joins only up to this many (one per day for over a century).
MAX_SNAPSHOT_DATES = 50_000

TRACKED_COLUMNS = ["startup_name", "startup_website_merged", "startup_city", "startup_status",
                   "startup_website_status", "startup_legal_status", "startup_description"]

MERGED_COLUMNS = ["startup_name", "startup_website_merged", "startup_city", "startup_postal", "startup_status",
                  "startup_website_status", "startup_legal_status", "startup_description"]


def snapshot(startups: DataFrame, date: str | _dt.date, columns: list[str]) -> DataFrame:
    """One row per firm of the snapshot taken on ``date``."""
    day = _dt.date.fromisoformat(date) if isinstance(date, str) else date
    return (startups.where(F.col("snapshot_date") == F.lit(day))
            .select("record_id", *columns).dropDuplicates(["record_id"]))


def diff_keys(startups: DataFrame, old_date: str, new_date: str) -> DataFrame:
    """Firms present in exactly one of two snapshots, marked ``added`` or ``removed``."""
    old = snapshot(startups, old_date, [])
    new = snapshot(startups, new_date, [])
    added = new.join(old, "record_id", "left_anti").withColumn("side", F.lit("added"))
    removed = old.join(new, "record_id", "left_anti").withColumn("side", F.lit("removed"))
    return added.unionByName(removed)


def _changes(pairs: DataFrame, tracked: list[str], include_fills: bool, extra: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").cast("string").alias("old_value"),
                               F.col(f"n_{c}").cast("string").alias("new_value")) for c in tracked])
    events = pairs.select("record_id", *extra, F.inline(cells))
    changed = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    if not include_fills:
        changed = changed & F.col("old_value").isNotNull()
    return events.where(changed).withColumn("update_type", F.col("column_name"))


def diff_snapshots(startups: DataFrame, old_date: str, new_date: str, tracked: list[str] = TRACKED_COLUMNS,
                   include_fills: bool = False) -> DataFrame:
    """One event per firm and tracked column whose value changed between two snapshots.

    A value that appears where there was none is not an event unless ``include_fills``; a value that
    disappears is."""
    old = snapshot(startups, old_date, tracked).select("record_id", *[F.col(c).alias(f"o_{c}") for c in tracked])
    new = snapshot(startups, new_date, tracked).select("record_id", *[F.col(c).alias(f"n_{c}") for c in tracked])
    return _changes(old.join(new, "record_id"), tracked, include_fills, [])


def last_two_snapshot_dates(startups: DataFrame) -> tuple[_dt.date, _dt.date]:
    """The two most recent snapshot dates (a handful of distinct values, read as one small row)."""
    row = (startups.select("snapshot_date").distinct()
           .agg(F.max_by("snapshot_date", "snapshot_date").alias("new"),
                F.sort_array(F.collect_list("snapshot_date"), asc=False).alias("all"))
           .select("new", F.get("all", 1).alias("old")).first())
    return row["old"], row["new"]


def snapshot_changes(startups: DataFrame, tracked: list[str] = TRACKED_COLUMNS) -> DataFrame:
    """Change events for every pair of consecutive snapshot dates, each tagged with the newer date.

    Snapshots are placed by ``snapshot_date`` whatever their load time. The distinct dates are few, so
    numbering them is a tiny aggregate that is broadcast into the join once its size is checked."""
    rows = startups.select("record_id", "snapshot_date", *tracked).dropDuplicates(["record_id", "snapshot_date"])
    dates = startups.select("snapshot_date").distinct()
    numbered = bounded_broadcast(dates.withColumn("k", F.row_number().over(Window.orderBy("snapshot_date"))),
                                 MAX_SNAPSHOT_DATES)
    indexed = rows.join(numbered, "snapshot_date")
    old = indexed.select("record_id", (F.col("k") + 1).alias("k"), *[F.col(c).alias(f"o_{c}") for c in tracked])
    new = indexed.select("record_id", "k", F.col("snapshot_date").alias("new_date"),
                         *[F.col(c).alias(f"n_{c}") for c in tracked])
    pairs = old.join(new, ["record_id", "k"])
    return _changes(pairs, tracked, False, ["new_date"]).select(
        "record_id", "new_date", "column_name", "old_value", "new_value")


def stamped(startups: DataFrame, columns: list[str] = MERGED_COLUMNS) -> DataFrame:
    """Snapshot rows as upsert state: each column paired with the date it was seen, NULL when unset."""
    return startups.select("record_id", F.col("snapshot_date").alias("last_snapshot_date"), *[
        F.when(F.col(c).isNotNull(), F.struct(F.col("snapshot_date").alias("d"), F.col(c).alias("v"))).alias(c)
        for c in columns])


def upsert_snapshots(state: DataFrame, incoming: DataFrame, columns: list[str] = MERGED_COLUMNS) -> DataFrame:
    """Keyed upsert: unseen firms are inserted, and a stored value is only replaced by a non-NULL value of a
    later snapshot. The result does not depend on arrival order, and re-applying a snapshot changes nothing."""
    return merge_stamped(state.unionByName(stamped(incoming, columns)), columns)


def merge_stamped(rows: DataFrame, columns: list[str] = MERGED_COLUMNS) -> DataFrame:
    """One row per firm from rows of upsert state: of each column the value seen last."""
    return rows.groupBy("record_id").agg(F.max("last_snapshot_date").alias("last_snapshot_date"), *[F.max(c).alias(c) for c in columns])


def merge_snapshots(startups: DataFrame, columns: list[str] = MERGED_COLUMNS) -> DataFrame:
    """All snapshots merged into one firm table, as if applied one at a time in date order."""
    empty = stamped(startups, columns).where(F.lit(False))
    merged = upsert_snapshots(empty, startups, columns)
    return merged.select("record_id", *[F.col(f"{c}.v").alias(c) for c in columns], "last_snapshot_date")


def patch_records(table: DataFrame, patch: DataFrame, columns: list[str], only_filled: bool = False,
                  key: str = "record_id") -> DataFrame:
    """Update ``columns`` of ``table`` from ``patch`` rows with the same key; never inserts.

    A NULL in the patch clears the stored value unless ``only_filled``."""
    p = patch.select(F.col(key), F.lit(True).alias("_matched"), *[F.col(c).alias(f"_p_{c}") for c in columns])
    j = table.join(p, key, "left")

    def value(c: str) -> Column:
        new = F.col(f"_p_{c}")
        if only_filled:
            return F.coalesce(new, F.col(c))
        return F.when(F.col("_matched"), new).otherwise(F.col(c))

    out = [value(c).alias(c) if c in columns else F.col(c) for c in table.columns]
    return j.select(*out)


HISTORY_COLUMNS = ["startup_name", "startup_website_merged", "startup_postal", "startup_city", "startup_status"]


def startup_history(startups: DataFrame, columns: list[str] = HISTORY_COLUMNS) -> DataFrame:
    """One row per firm and period in which it was listed in every snapshot with the same values of ``columns``.

    Snapshots are placed by date, whenever they were loaded. A snapshot without the firm ends its period, and so does any
    change, also to or from NULL. The list of snapshot dates has one row per export."""
    dates = startups.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("k"),
        F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).isNull().alias("last"))
    rows = startups.dropDuplicates(["record_id", "snapshot_date"]).select("record_id", "snapshot_date", *columns).join(
        bounded_broadcast(dates, MAX_SNAPSHOT_DATES), "snapshot_date")
    of_firm = Window.partitionBy("record_id").orderBy("k")
    values = F.struct(*columns)
    goes_on = (F.lag("k").over(of_firm) == F.col("k") - 1) & F.lag(values).over(of_firm).eqNullSafe(values)
    periods = rows.withColumn("_begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    periods = periods.withColumn("_period", F.sum("_begins").over(of_firm))
    return periods.groupBy("record_id", "_period").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"), F.count(F.lit(1)).alias("n_snapshots"),
        F.bool_or("last").alias("is_current"), *[F.first(c).alias(c) for c in columns]).drop("_period")


def startup_cohorts(startups: DataFrame) -> DataFrame:
    """Per founding year and snapshot date: firms listed, active, dead, dead since the preceding date, and gone since.

    A firm's founding year is that of its newest snapshot. The list of snapshot dates has one row per export."""
    status = imputed_status(F.col("startup_status"), F.col("startup_website_status"))
    rows = startups.dropDuplicates(["record_id", "snapshot_date"]).select("record_id", "snapshot_date", "founding_date_merged", status.alias("status"))
    by_date = Window.orderBy("snapshot_date")
    dates = startups.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(by_date).alias("before"), F.lead("snapshot_date").over(by_date).alias("after"))
    of_firm = Window.partitionBy("record_id").orderBy("snapshot_date")
    year = F.regexp_extract("founding_date_merged", "^([0-9]{4})", 1)
    newest = F.last("founding_date_merged").over(of_firm.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    dead = F.col("status") == "dead"
    seen = rows.withColumn("founding_date_merged", newest).select(
        year.try_cast("int").alias("cohort"), "snapshot_date", (F.col("status") == "active").alias("active"), dead.alias("dead"),
        F.lag("snapshot_date").over(of_firm).alias("last_seen"), F.lag(dead).over(of_firm).alias("was_dead"),
        F.lead("snapshot_date").over(of_firm).alias("next_seen")).join(F.broadcast(dates), "snapshot_date")
    turned = F.col("dead") & F.coalesce((F.col("last_seen") == F.col("before")) & ~F.col("was_dead"), F.lit(False))
    gone = F.col("after").isNotNull() & ~F.col("next_seen").eqNullSafe(F.col("after"))
    event = lambda date, listed, active, dead, turned: F.struct(
        date.alias("snapshot_date"), listed.alias("listed"), active.alias("active"), dead.alias("dead"), turned.alias("turned"))
    no = F.lit(False)
    here = event(F.col("snapshot_date"), F.lit(True), F.col("active"), F.col("dead"), turned)
    left = event(F.col("after"), no, no, no, no)
    events = seen.select("cohort", F.inline(F.when(gone, F.array(here, left)).otherwise(F.array(here))))
    return events.groupBy("cohort", "snapshot_date").agg(
        F.count_if("listed").alias("n_firms"), F.count_if("active").alias("n_active"), F.count_if("dead").alias("n_dead"),
        F.count_if("turned").alias("n_turned_dead"), F.count_if(~F.col("listed")).alias("n_gone"))
