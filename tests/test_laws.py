"""Laws the jobs promise: idempotence under repeated rows, order independence, streams equal to batches,
and round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import rows_of
from firmlens.operators import changes, timeline
from firmlens.plans import catalog, pipelines
from firmlens.plans.common import Inputs
from firmlens.sources import views
from firmlens.streaming import upserts


@pytest.fixture(params=["sf0.01", "odd"])
def both_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_current_firms_ignore_older_and_repeated_rows(spark, sf_dir):
    s = Inputs(spark, sf_dir).table("startups")
    once = views.current_firms(s)
    twice = views.current_firms(s.unionByName(s).unionByName(s.where(F.col("snapshot_date") < F.lit("2024-01-01"))))
    assert rows_of(once) == rows_of(twice)
    assert once.count() == s.select("record_id").distinct().count()


def test_latest_profiles_unchanged_by_reingestion(spark, sf_dir):
    p = Inputs(spark, sf_dir).table("profiles")
    assert rows_of(views.latest_profiles(p)) == rows_of(views.latest_profiles(p.unionByName(p)))


def test_merge_snapshots_is_order_independent_and_stepwise(spark, sf_dir):
    s = Inputs(spark, sf_dir).table("startups")
    whole = changes.merge_snapshots(s)
    dates = sorted(r[0] for r in s.select("snapshot_date").distinct().collect())
    state = changes.stamped(s, changes.MERGED_COLUMNS).where(F.lit(False))
    for d in reversed(dates):  # applied newest first, and one at a time
        state = changes.upsert_snapshots(state, s.where(F.col("snapshot_date") == F.lit(d)))
    stepwise = state.select("record_id", *[F.col(f"{c}.v").alias(c) for c in changes.MERGED_COLUMNS],
                            "last_snapshot_date")
    assert rows_of(whole) == rows_of(stepwise)
    again = changes.upsert_snapshots(state, s)
    assert rows_of(again.select("record_id", "last_snapshot_date")) == rows_of(state.select("record_id",
                                                                                            "last_snapshot_date"))


def test_snapshot_compared_with_itself_is_empty(spark, sf_dir):
    s = Inputs(spark, sf_dir).table("startups")
    d = s.agg(F.max("snapshot_date")).first()[0]
    assert changes.diff_snapshots(s, d, d).count() == 0
    assert changes.diff_keys(s, d, d).count() == 0


def test_covered_months_match_brute_force(spark, sf_dir):
    jobs = Inputs(spark, sf_dir).jobs()
    got = {r["record_id"]: r["months"] for r in timeline.covered_months(timeline.with_months(jobs)).collect()}
    rows = timeline.with_months(jobs).select("record_id", "start_month", "end_month").collect()
    want: dict[str, set | None] = {}
    for r in rows:
        if r["start_month"] is None or r["end_month"] is None:
            want[r["record_id"]] = None
            continue
        if want.get(r["record_id"], set()) is None:
            continue
        want.setdefault(r["record_id"], set()).update(range(r["start_month"], r["end_month"]))
    assert got == {k: (0 if v is None else len(v)) for k, v in want.items()}


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    for name in ["total_work_time", "site_status", "merge_snapshots", "company_counts"]:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(catalog.JOBS[name](spark, sf_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(catalog.JOBS[name](spark, sf_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert a == b, name


def test_stream_of_profiles_equals_batch(spark, both_dir, scratch_dir):
    streamed = upserts.stream_latest_profiles(spark, both_dir, os.path.join(scratch_dir, "p"))
    batch = catalog.JOBS["latest_profiles"](spark, both_dir).select(*streamed.columns)
    assert rows_of(streamed) == rows_of(batch)


def test_stream_of_probes_equals_batch_and_survives_restart(spark, both_dir, scratch_dir):
    out = os.path.join(scratch_dir, "s")
    first = rows_of(upserts.stream_site_status(spark, both_dir, out))
    again = rows_of(upserts.stream_site_status(spark, both_dir, out))
    assert first == again == rows_of(catalog.JOBS["site_status"](spark, both_dir))


def test_stream_of_snapshots_equals_batch(spark, both_dir, scratch_dir):
    streamed = upserts.stream_snapshot_changes(spark, both_dir, os.path.join(scratch_dir, "c"))
    batch = changes.snapshot_changes(Inputs(spark, both_dir).table("startups"))
    assert rows_of(streamed) == rows_of(batch.select(*streamed.columns))


def test_assembled_profiles_decode_to_the_cleaned_history(spark, sf_dir):
    p = Inputs(spark, sf_dir).table("profiles")
    assembled = pipelines.assemble_profiles(p)
    assert assembled.count() == p.select("record_id").distinct().count()
    ok = assembled.where(F.col("scraped_founder_linkedin_url") != views.FAILED_CAPTURE)
    decoded = views.decode_experiences(ok).drop("pos")
    original = views.decode_experiences(views.latest_profiles(p)).drop("pos").withColumn(
        "institution_linkedin_url",
        F.when(~F.coalesce(F.col("institution_linkedin_url").contains("/search/"), F.lit(False)),
               F.col("institution_linkedin_url")))
    assert rows_of(decoded) == rows_of(original)
    edu = views.decode_educations(ok).drop("pos")
    assert edu.count() == views.decode_educations(views.latest_profiles(p)).count()


def test_snapshot_upserts_into_a_stored_table_are_restartable(spark, sf_dir, scratch_dir):
    s = Inputs(spark, sf_dir).table("startups")
    table_dir = os.path.join(scratch_dir, "firms")
    dates = sorted(r[0] for r in s.select("snapshot_date").distinct().collect())
    for d in dates[::2] + dates[1::2]:  # out of order
        current = pipelines.upsert_snapshot(spark, table_dir, s.where(F.col("snapshot_date") == F.lit(d)))
    assert rows_of(current) == rows_of(changes.merge_snapshots(s))
    again = pipelines.upsert_snapshot(spark, table_dir, s.where(F.col("snapshot_date") == F.lit(dates[-1])))
    assert rows_of(again) == rows_of(current)


def test_streams_survive_restarts_with_late_and_repeated_rows(spark, sf_dir, scratch_dir):
    """Rows arrive as files in ingestion order (and again, repeated); the stream is restarted after every
    arrival from its checkpoint. The final table equals the batch result over all rows."""
    arrivals = os.path.join(scratch_dir, "tables")
    out = os.path.join(scratch_dir, "stream")
    p = Inputs(spark, sf_dir).table("profiles")
    days = sorted(r[0] for r in p.select(F.to_date("ingested_at").alias("d")).distinct().collect())
    cut = [days[len(days) // 3], days[2 * len(days) // 3]]
    parts = [p.where(F.to_date("ingested_at") < F.lit(cut[0])),
             p.where((F.to_date("ingested_at") >= F.lit(cut[0])) & (F.to_date("ingested_at") < F.lit(cut[1]))),
             p.where(F.to_date("ingested_at") >= F.lit(cut[1])),
             p.where(F.to_date("ingested_at") < F.lit(cut[0]))]
    for k, part in enumerate(parts):
        part.write.mode("append").parquet(os.path.join(arrivals, "profiles.parquet"))
        result = upserts.stream_latest_profiles(spark, arrivals, out)
    batch = catalog.JOBS["latest_profiles"](spark, sf_dir).select(*result.columns)
    assert rows_of(result) == rows_of(batch)


def _arrive_in_parts(parts, folder, name):
    for part in parts:
        part.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        yield


def test_status_stream_with_late_rows_and_restarts_equals_batch(spark, sf_dir, scratch_dir):
    """Probe rows arrive newest month first, then older months late, then repeated; restart after each."""
    arrivals, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "stream")
    p = Inputs(spark, sf_dir).table("probes")
    last = p.agg(F.max("probed_at")).first()[0]
    cut = F.lit(last.replace(day=1))
    parts = [p.where(F.col("probed_at") >= cut), p.where(F.col("probed_at") < cut),
             p.where(F.col("probed_at") >= cut).withColumn("probe_id", F.col("probe_id") + 10 ** 9)]
    for _ in _arrive_in_parts(parts, arrivals, "probes"):
        result = upserts.stream_site_status(spark, arrivals, out)
    assert rows_of(result) == rows_of(catalog.JOBS["site_status"](spark, sf_dir).select(*result.columns))


def test_change_stream_with_a_late_snapshot_equals_batch(spark, sf_dir, scratch_dir):
    """Snapshot exports arrive in date order except one that is loaded after all newer ones."""
    arrivals, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "stream")
    s = Inputs(spark, sf_dir).table("startups")
    dates = sorted(r[0] for r in s.select("snapshot_date").distinct().collect())
    late = dates[len(dates) // 2]
    parts = [s.where(F.col("snapshot_date") == F.lit(d)) for d in dates if d != late]
    parts.append(s.where(F.col("snapshot_date") == F.lit(late)))
    for _ in _arrive_in_parts(parts, arrivals, "startups"):
        result = upserts.stream_snapshot_changes(spark, arrivals, out)
    batch = changes.snapshot_changes(s).select(*result.columns)
    assert rows_of(result) == rows_of(batch)


def test_patching_updates_listed_columns_by_key_and_never_inserts(spark):
    table = spark.createDataFrame([("r1", "A", "x"), ("r2", "B", "y")], "record_id string, name string, city string")
    patch = spark.createDataFrame([("r1", None, "z"), ("r9", "N", "n")], "record_id string, name string, city string")
    cleared = {r["record_id"]: (r["name"], r["city"])
               for r in changes.patch_records(table, patch, ["name", "city"]).collect()}
    assert cleared == {"r1": (None, "z"), "r2": ("B", "y")}
    filled = {r["record_id"]: (r["name"], r["city"])
              for r in changes.patch_records(table, patch, ["name", "city"], only_filled=True).collect()}
    assert filled == {"r1": ("A", "z"), "r2": ("B", "y")}


def test_change_stream_drops_events_that_a_late_snapshot_makes_void(spark, sf_dir, scratch_dir):
    """Snapshots d1 and d3 arrive first (events at d3); then a late d2 equal to d3 arrives, after which d3
    has no event left. The stream must end equal to the batch result over all arrivals."""
    arrivals, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "stream")
    s = Inputs(spark, sf_dir).table("startups")
    dates = sorted(r[0] for r in s.select("snapshot_date").distinct().collect())
    d1, d2, d3 = dates[0], dates[1], dates[2]
    first = s.where(F.col("snapshot_date") == F.lit(d1))
    third = s.where(F.col("snapshot_date") == F.lit(d3))
    late = third.withColumn("snapshot_date", F.lit(d2))
    parts = [first, third, late]
    for _ in _arrive_in_parts(parts, arrivals, "startups"):
        result = upserts.stream_snapshot_changes(spark, arrivals, out)
    batch = changes.snapshot_changes(first.unionByName(third).unionByName(late)).select(*result.columns)
    assert rows_of(result) == rows_of(batch)
    assert result.where(F.col("new_date") == F.lit(d3)).count() == 0
    assert rows_of(batch.where(F.col("new_date") == F.lit(d2))) != []
