"""Structured Streaming jobs that keep keyed tables current as raw rows arrive.

Which row of a key is current depends only on the rows (newest capture, latest probe run), so the newest row of all rows is
the newest of each batch's newest. Every micro-batch therefore writes one Parquet folder with its newest row per key, and
readers take the newest of these. No batch reads or rewrites what is stored, late and repeated rows cannot replace newer
ones, and a batch that is replayed after a restart writes the same folder again.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators import changes
from firmlens.operators.enrichment import latest_outcomes, site_status
from firmlens.session import checkpoint_dir
from firmlens.sources.tables import SCHEMAS, table_path
from firmlens.sources.views import PROFILE_COLUMNS, latest_profiles


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table of the data set as a file stream (the table may be one file or a folder of files)."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob keeps the source working whether the path is a single file or a folder of arriving files.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job's checkpoint and output under the cluster's shared checkpoint folder.

    Only a local session without a configured checkpoint folder falls back to a local temporary folder."""
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming jobs")
        base = tempfile.mkdtemp(prefix="firmlens-")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex}")


Newest = Callable[[DataFrame], DataFrame]


def keep_newest(spark: SparkSession, base_dir: str, name: str, newest: Newest, out: str) -> DataFrame:
    """Take in the rows of a table that arrived since the last call, and return the current row of every key.

    ``newest`` cuts rows to the current one per key; it is applied to each batch and again on reading. What was taken in is
    noted in a checkpoint under ``out``, beside the stored batches."""
    stored = os.path.join(out, "newest")

    def write_batch(batch: DataFrame, number: int) -> None:
        newest(batch).select(*batch.columns).write.mode("overwrite").parquet(os.path.join(stored, f"batch={number}"))

    query = (stream_table(spark, base_dir, name).writeStream.option("checkpointLocation", os.path.join(out, "checkpoint"))
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        rows = spark.read.schema(SCHEMAS[name]).parquet(stored)
    except AnalysisException:  # nothing has arrived yet
        rows = spark.createDataFrame([], SCHEMAS[name])
    return newest(rows.drop("batch"))


def latest_profile_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incremental: each founder's latest successful profile with all its columns, brought up to date with the capture rows
    that arrived since the last run."""
    return keep_newest(spark, base_dir, "profiles", latest_profiles, out_dir or work_dir(spark, "latest_profiles")).select(*PROFILE_COLUMNS)


def stream_latest_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming: the histories in each founder's latest successful profile, kept current as capture rows arrive."""
    return latest_profile_table(spark, base_dir, out_dir).select(
        "record_id", "scraped_date_last_scraped_linkedin", "scraped_experience", "scraped_education")


def stream_site_status(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming: the current website status per URL, kept current as probe rows arrive."""
    return site_status(keep_newest(spark, base_dir, "probes", latest_outcomes, out_dir or work_dir(spark, "site_status")))


# ---------------------------------------------------------------- snapshot changes

def _dates_to_refresh(stored_dates: list, batch_dates: list) -> list:
    """New dates of a batch and the date after each of them: their consecutive pairs may have changed."""
    all_dates = sorted(set(stored_dates) | set(batch_dates))
    out = set(batch_dates)
    for d in batch_dates:
        i = all_dates.index(d)
        if i + 1 < len(all_dates):
            out.add(all_dates[i + 1])
    return sorted(out)


def stream_snapshot_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            tracked: list[str] = changes.TRACKED_COLUMNS) -> DataFrame:
    """Change events between consecutive snapshot dates, kept correct as snapshot rows arrive in any order.

    Each micro-batch appends its rows to one snapshot store partitioned by ``snapshot_date``; the event log is
    partitioned by ``new_date``, and only the partitions whose pair of dates the batch touched are rebuilt
    (dynamic partition overwrite), so a late snapshot corrects exactly the events around it."""
    out = out_dir or work_dir(spark, "snapshot_changes")
    store = os.path.join(out, "snapshots")
    events_path = os.path.join(out, "events")
    cols = ["record_id", "snapshot_date", *tracked]
    store_schema = "record_id string, " + ", ".join(f"{c} string" for c in tracked) + ", snapshot_date date"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols).dropDuplicates(["record_id", "snapshot_date"])
        batch_dates = [r[0] for r in rows.select("snapshot_date").distinct().collect()]
        if not batch_dates:
            return
        # Rows of a batch that is replayed after a restart land twice; the store is de-duplicated on read.
        rows.write.mode("append").partitionBy("snapshot_date").parquet(store)
        stored = spark.read.schema(store_schema).parquet(store)
        stored_dates = [r[0] for r in stored.select("snapshot_date").distinct().collect()]  # names of folders, no rows
        refresh = _dates_to_refresh(stored_dates, batch_dates)
        ordered = sorted(set(stored_dates) | set(batch_dates))
        needed = set(refresh) | {ordered[ordered.index(d) - 1] for d in refresh if ordered.index(d) > 0}
        subset = stored.where(F.col("snapshot_date").isin(*sorted(needed))).dropDuplicates(["record_id", "snapshot_date"])
        events = changes.snapshot_changes(subset.select(*cols), tracked).where(F.col("new_date").isin(*refresh))
        # Every refreshed date gets one marker row (NULL column name), so that dynamic partition overwrite
        # replaces the date's partition even when it no longer has any event; readers skip the markers.
        markers = spark.createDataFrame([(d,) for d in refresh], "new_date date").select(
            *[F.lit(None).cast("string").alias(c) for c in ("record_id", "column_name", "old_value", "new_value")],
            "new_date")
        rows_out = events.select("record_id", "column_name", "old_value", "new_value", "new_date").unionByName(markers)
        (rows_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("new_date").parquet(events_path))

    query = (stream_table(spark, base_dir, "startups").writeStream.option("checkpointLocation",
                                                                          os.path.join(out, "checkpoint"))
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    schema = "record_id string, column_name string, old_value string, new_value string, new_date date"
    try:
        result = spark.read.schema(schema).parquet(events_path).where(F.col("column_name").isNotNull())
    except AnalysisException:
        result = spark.createDataFrame([], schema)
    return result.select("record_id", "new_date", "column_name", "old_value", "new_value")

