"""Change requests, duplicate firms, founding teams and the founder table, on rows the tests build and against the jobs
they are made of."""

from __future__ import annotations

import datetime as dt
import json
import random

from firmlens.operators import duplicates, edits
from firmlens.plans import catalog
from firmlens.sources.tables import SCHEMAS


def test_requests_apply_in_order_of_sending_and_bad_ones_are_returned(spark):
    # Made-up firms and requests.
    firms = spark.createDataFrame([("r1", "Alt", None, "70173", "Ulm", "active", None), ("r2", "Beta", None, None, None, None, None)],
                                  "record_id string, " + ", ".join(f"{c} string" for c in edits.EDITABLE))
    bodies = [
        {"id": "r1", "fields": {"startup_name": "Neu", "startup_city": None}}, {"id": "r1", "fields": {"startup_name": "Mitte"}, "note": 1},
        {"fields": {"startup_name": "Gamma"}}, {"id": None, "fields": {}}, {"id": "r9", "fields": {"startup_name": "x"}},
        {"id": "r2", "fields": {"startup_name": "x", "mood": "good"}}, {"id": "r2", "fields": {"startup_postal": 70173}},
        {"id": 2, "fields": {}}, {"id": "r2"}, ["r2"]]
    sent = [5, 4, 1, 1, 1, 1, 1, 1, 1, 1]
    rows = [(n, dt.datetime(2024, 1, day), json.dumps(body)) for n, (day, body) in enumerate(zip(sent, bodies))]
    requests = spark.createDataFrame([*rows, (10, dt.datetime(2024, 1, 1), '{"id": "r2", "fie'), (11, dt.datetime(2024, 1, 1), None)], SCHEMAS["record_edits"])
    got = {r["record_id"]: tuple(r)[1:] for r in edits.apply_edits(firms, requests).collect()}
    assert got == {"r1": ("Neu", None, "70173", None, "active", None, 2), "r2": ("Beta", None, None, None, None, None, 0),
                   "new-2": ("Gamma", None, None, None, None, None, 1), "new-3": (None, None, None, None, None, None, 1)}
    reasons = {r["edit_id"]: r["reason"] for r in edits.rejected_edits(firms, requests).collect()}
    assert reasons == {4: "unknown firm", 5: "unknown column", 6: "value is not text", **dict.fromkeys([7, 8, 9, 10, 11], "not a request")}


def test_duplicates_are_joined_through_others(spark):
    page = "proflink.example/company/"
    rows = [("c", "Nova GmbH", page + "nova", None), ("b", " nova", "https://www." + page + "Nova/about", "https://nova.example/x"),
            ("a", "NOVA UG", None, "www.Nova.example"), ("d", "Nova", None, "other.example"), ("e", "Nova Labs", page + "nova", None),
            ("f", None, page + "nova", None), ("g", "GmbH", page + "nova", None), ("h", "GmbH", page + "nova", None)]
    firms = spark.createDataFrame(rows, "record_id string, startup_name string, startup_linkedin_url string, startup_website_merged string")
    got = sorted(tuple(r) for r in duplicates.duplicate_firms(firms).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_teams_and_founder_table_agree_with_the_jobs_they_combine(spark, odd_dir):
    job = lambda name: catalog.JOBS[name](spark, odd_dir).collect()
    by = lambda name, column: {r["record_id"]: r[column] for r in job(name)}
    level, years = by("highest_degree", "p_highest_level"), by("total_work_time", "total_work_time")
    serial, abroad = by("serial_founder", "p_serial_founder"), by("worked_abroad", "p_worked_abroad")
    profiles = {r["record_id"] for r in job("latest_profiles")}
    founders = spark.read.parquet(f"{odd_dir}/founders.parquet").collect()
    teams = {r["record_id"]: tuple(r)[1:] for r in job("startup_teams")}
    assert sorted(teams) == sorted(r["record_id"] for r in job("current_startups"))
    unknown = set()
    members = {firm: [] for firm in teams}
    for founder in founders:
        for firm in set(founder["founder_startups"] or []) - {None}:
            members[firm].append(founder) if firm in teams else unknown.add((founder["founder_record_id"], firm))
    for firm, team in members.items():
        ids = [f["founder_record_id"] for f in team]
        worked = [years[i] for i in ids if years.get(i) is not None]
        *counts, mean = teams[firm]
        assert counts == [len(ids), sum(i in profiles for i in ids), sum(serial.get(i) == "serial" for i in ids), sum(level.get(i) == "PhD" for i in ids),
                          sum(abroad.get(i) == "has_worked_abroad" for i in ids), sum(f["gender"] == "female" for f in team)]
        assert mean is None if not worked else abs(mean - sum(worked) / len(worked)) < 1e-9
    assert {tuple(r) for r in job("unknown_team_firms")} == unknown

    table = job("founder_dataset")
    assert sorted(r["founder_record_id"] for r in table) == sorted(f["founder_record_id"] for f in founders)
    for row in table:
        who = row["founder_record_id"]
        assert (row["highest_education_level"], row["work_experience"], row["founding_experience"]) == (level.get(who), years.get(who), serial.get(who))
        assert who in profiles or row["certificates"] is None


def test_lists_in_profile_cells(spark):
    from firmlens.operators.founders import listed
    cells = ['{"name": {"10": "c", "2": "b", "0": "b", "3": null}}', "{}", "None given", None, '{"name": {"0"', '{"other": {"0": "x"}}']
    df = spark.createDataFrame([(n, c) for n, c in enumerate(cells)], "n int, cell string")
    assert [r[0] for r in df.orderBy("n").select(listed(df["cell"], "name")).collect()] == [["b", "b", "c"], [], [], [], None, []]


def test_long_chains_and_stars_settle(spark):
    rng = random.Random(2)
    chain = list(range(0, 60))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1000, i) for i in range(1001, 1100)] + [(2000, 2001), (2001, 2000), (5, 5)]
    rows = duplicates.components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {row["node"]: row["root"] for row in rows} == {i: 0 for i in range(1, 60)} | {i: 1000 for i in range(1001, 1100)} | {2001: 2000}
    assert len(rows) == 59 + 99 + 1
