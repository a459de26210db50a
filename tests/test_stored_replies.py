"""Searches, page descriptions, exports, logs and incremental tables on small rows worked out by hand. All firms, links and
texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import rows_of
from firmlens import __main__ as command
from firmlens.operators import companies, enrichment, timeline
from firmlens.plans import catalog, pipelines
from firmlens.plans.common import Inputs
from firmlens.sources.tables import SCHEMAS
from firmlens.streaming import upserts

HOST = "proflink.example/company/"


def made(spark, table, rows):
    """Rows of a table given by some of its columns; the others are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def day(month, date=1):
    return dt.datetime(2024, month, date)


def reply(query, rank, slug, country="Germany", staff=50, at=day(5), service="search"):
    return {"service": service, "query": query, "replied_at": at, "rank": rank, "url": f"de.{HOST}{slug}/about/", "title": slug.title(),
            "country": country, "staff_max": staff}


@pytest.fixture(scope="module")
def replies(spark):
    return made(spark, "service_replies", [
        reply("Acme", 1, "acme-at", country="Austria"), reply("Acme", 2, "acme-huge", staff=500), reply("Acme", 3, "acme-nowhere", country=None),
        reply("Acme", 4, "acme-sizeless", staff=None), reply("Acme", 6, "acme-later"), reply("Acme", 5, "acme", staff=200),
        reply("Acme", 5, "acme", staff=200), reply("Acme", 1, "acme-old", at=day(4)),
        reply("Bolt", 1, "bolt-old", at=day(1)), reply("Bolt", 1, "bolt-abroad", country="Austria", at=day(2)),
        reply("Core", 1, "core", service="geocoder"), reply("acme", 1, "other-case")])


@pytest.fixture(scope="module")
def firms(spark):
    names = {"r1": "Acme GmbH", "r2": " Acme  UG (haftungsbeschränkt)", "r3": "Bolt", "r4": "Core", "r5": None, "r6": "GmbH", "r7": "Acme"}
    links = {"r2": " ", "r7": f"https://www.{HOST}stored"}
    return made(spark, "startups", [{"record_id": r, "snapshot_date": dt.date(2024, 3, 31), "loaded_at": day(4), "startup_name": name,
                                     "startup_linkedin_url": links.get(r), "startup_website_merged": "https://acme.example"} for r, name in names.items()])


def test_first_search_hit_within_limits_of_the_newest_search(firms, replies):
    found = {r["record_id"]: r["startup_linkedin_url"] for r in companies.fill_company_url(firms, replies).collect()}
    link = f"https://www.{HOST}acme"
    assert found == {"r1": link, "r2": link, "r3": None, "r4": None, "r5": None, "r6": None}
    larger = {r["record_id"]: r["startup_linkedin_url"] for r in companies.fill_company_url(firms, replies, max_staff=500).collect()}
    assert larger["r1"] == f"https://www.{HOST}acme-huge"


def test_found_profiles_are_checked_against_the_website(spark, firms, replies):
    page = {"url": f"https://www.{HOST}acme/", "fetched_at": day(5), "labels": ["Website"], "values": ["http://www.acme.example/de"],
            "summary_items": [], "paragraphs": [], "employees": []}
    pages = made(spark, "company_pages", [page, page | {"url": f"{HOST}stored", "values": ["https://else.example"]}])
    rows = {r["record_id"]: (r["startup_linkedin_url"], r["profile_source"], r["validation_linkedin"])
            for r in pipelines.find_profiles(firms, pages, replies).collect()}
    assert rows["r1"] == rows["r2"] == (f"https://www.{HOST}acme", "search", "Passed")
    assert rows["r7"] == (f"https://www.{HOST}stored", "stored", "Failed")
    assert rows["r3"] == (None, None, "Failed") and len(rows) == 7


@pytest.mark.parametrize("html, found", [
    ('<meta name="description" content="a > b, c">', "a > b, c"), ("<META content='x \"y\" > z' NAME='Description'/>", 'x "y" > z'),
    ('<meta charset="utf-8"><meta name="description" content="plain">', "plain"), ("<meta name='description' content=''>", ""),
    ('<meta name="keywords" content="a>b"><meta property="description" content="no">', None),
    ('<meta name=broken" ><meta name="description" content="after a stray quote">', "after a stray quote")])
def test_descriptions_that_hold_brackets(spark, html, found):
    pages = made(spark, "web_pages", [{"url": "u", "status_code": 200, "fetched_at": day(1), "html": html}])
    assert enrichment.page_descriptions(pages).first()["description"] == found


def test_export_is_patched_into_the_firm_table(spark, sf_dir):
    before = Inputs(spark, sf_dir).firms()
    export = catalog.JOBS["format_company_export"](spark, sf_dir)
    patched = catalog.JOBS["patch_company_export"](spark, sf_dir)
    assert patched.columns == [*before.columns, "founding_year_linkedin", "employee_list_linkedin"]
    assert rows_of(patched.drop(*companies.EXPORT_COLUMNS)) == rows_of(before.drop("data_source"))
    assert rows_of(patched.join(export.select("record_id"), "record_id").select(*export.columns)) == rows_of(export) != []
    assert rows_of(patched.join(export, "record_id", "left_anti").select("record_id", "data_source")) == rows_of(
        before.join(export, "record_id", "left_anti").select("record_id", "data_source"))
    assert rows_of(companies.patch_from_export(patched, export)) == rows_of(patched)


def test_a_repeated_run_replaces_its_own_log_rows(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    rows = spark.createDataFrame([("a", "address"), ("b", "status"), ("c", "status")], "record_id string, rule string")
    pipelines.write_log(rows, log, "rule", "2024-06-01")
    pipelines.write_log(rows, log, "rule", "2024-06-02")
    once = rows_of(spark.read.parquet(log))
    pipelines.write_log(rows, log, "rule", "2024-06-02")
    assert rows_of(spark.read.parquet(log)) == once and len(once) == 6
    pipelines.write_log(rows.where("rule = 'status'"), log, "rule", "2024-06-02")  # an issue that is mended leaves the log
    assert spark.read.parquet(log).where("run_date = '2024-06-02'").count() == 2
    assert spark.read.parquet(log).where("run_date = '2024-06-01'").count() == 3


def test_validation_run_writes_its_five_issue_logs(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "validated")
    for _ in range(2):
        assert command.main(["run", "validate_startups", sf_dir, out, "--run-date", "2024-06-01"]) == 0
    log = spark.read.parquet(f"{out}_issues").drop("run_date")
    expected = catalog.JOBS["validation_issues"](spark, sf_dir)
    assert rows_of(log.select(*expected.columns)) == rows_of(expected)
    assert {r["rule"] for r in log.select("rule").distinct().collect()} == {"address", "status", "founding_year", "description", "redirect"}
    assert spark.read.parquet(out).count() == Inputs(spark, sf_dir).firms().count()


def test_latest_profile_table_grows_by_batches_of_changed_founders(spark, sf_dir, scratch_dir):
    arrivals, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "table")
    profiles = Inputs(spark, sf_dir).table("profiles")
    few = profiles.where("crc32(record_id) % 2 = 0")
    for part in (profiles, few, few):
        part.write.mode("append").parquet(os.path.join(arrivals, "profiles.parquet"))
        table = upserts.latest_profile_table(spark, arrivals, out)
    assert rows_of(table) == rows_of(catalog.JOBS["latest_profiles"](spark, sf_dir))
    stored = spark.read.parquet(os.path.join(out, "newest")).groupBy("batch").count()
    sizes = [r["count"] for r in stored.orderBy("batch").collect()]
    assert len(sizes) == 3 and sizes[1] == sizes[2] < sizes[0] == table.count()
    assert rows_of(upserts.latest_profile_table(spark, arrivals, out)) == rows_of(table)


@pytest.mark.parametrize("text, expected", [
    ("Jan 2020 - Mar 2021", ("Jan 2020", "Mar 2021", 15, 0.0)), ("2019 - 2021", ("2019", "2021", 25, 1.0)), ("2020", ("2020", "2020", 6, 0.5)),
    ("2020 - 2020", ("2020", "2020", 6, 0.5)), ("2020 - ", ("2020", "2020", 6, 0.5)), ("2024 - Mar 2024", ("2024", "Mar 2024", 3, 0.5)),
    ("Feb 2024 - Present", ("Feb 2024", "Present", 5, 0.0)), ("May 2021", ("May 2021", "May 2021", 1, 0.0)), ("soon", (None,) * 4), (None, (None,) * 4),
    ("2020 - 2021 - 2022", (None,) * 4)])
def test_timeline_texts(spark, text, expected):
    row = timeline.derive_timelines(spark.createDataFrame([("r", 0, text)], "record_id string, pos int, timeline_text string")).first()
    assert (row["start_text"], row["end_text"], row["months"], row["duration_margin"]) == expected


def test_fresh_status_and_imprint_replace_stored_values(spark):
    firm = {"snapshot_date": dt.date(2024, 3, 31), "loaded_at": day(4), "startup_website_status": "stored status", "startup_street": "Alte Str. 1",
            "startup_postal": "10115", "startup_city": "Berlin"}
    firms = made(spark, "startups", [firm | {"record_id": "a", "startup_website_merged": "https://a.example"},
                                     firm | {"record_id": "b", "startup_website_merged": "https://b.example"}])
    probes = made(spark, "probes", [{"probe_id": 1, "url": "https://a.example", "probed_at": day(5), "attempt": 1, "status_code": 404, "reason": "Not Found"}])
    imprints = made(spark, "imprints", [{"hostname": "www.a.example", "fetched_at": day(5),
                                         "body": '{"results": [{"street": "Neue Str. 2", "zip": "70173", "city": "Stuttgart"}], "social_links": []}'}])
    geocodes = made(spark, "geocodes", [{"query": "Neue Str. 2, 70173 Stuttgart", "latitude": 48.8, "longitude": 9.2, "geocoded_at": day(5)}])
    codes = made(spark, "region_codes", [{"nuts3": "'DE111'", "code": "'70173'", "ord": 1}])
    out, _bad = pipelines.enrich_firms(firms, probes, imprints, geocodes, codes)
    rows = {r["record_id"]: r for r in out.collect()}
    assert [rows["a"][c] for c in ("startup_website_status", "startup_street", "startup_city", "latitude", "startup_nuts3_code")] == [
        "404 - Not Found", "Neue Str. 2", "Stuttgart", 48.8, "DE111"]
    assert [rows["b"][c] for c in ("startup_website_status", "startup_street", "latitude", "startup_nuts3_code")] == [
        "stored status", "Alte Str. 1", None, "no german address"]


def test_descriptions_are_cleaned_and_translated(spark):
    firms = made(spark, "startups", [{"record_id": r, "startup_website_merged": f"https://{r}.example"} for r in ("a", "b", "c")])
    pages = made(spark, "web_pages", [{"url": f"https://{r}.example", "status_code": 200, "fetched_at": day(1), "html": f'<meta name="description" content="{text}">'}
                                      for r, text in (("a", "Wir bauen  Roboter!"), ("b", "Unbekannt."))])
    translations = made(spark, "translations", [{"source_text": "Wir bauen Roboter", "text_en": "We build robots", "translated_at": day(1)}])
    out, missing = pipelines.describe_firms(firms, pages, translations)
    assert {r["record_id"]: (r["website_description"], r["description_en"]) for r in out.collect()} == {
        "a": ("Wir bauen Roboter", "We build robots"), "b": ("Unbekannt.", "Translation Failed"), "c": (None, None)}
    assert [r["text"] for r in missing.collect()] == ["Unbekannt."]


def test_nine_profile_columns_of_a_confirmed_firm(spark):
    firm = {"record_id": "a", "startup_linkedin_url": f"{HOST}acme", "validation_linkedin": "Passed", "data_source": ["web"]}
    firms = made(spark, "startups", [firm, firm | {"record_id": "b", "validation_linkedin": "Failed"}])
    card = lambda pos, name, uni: (pos, f"{name}\n1st\n-\nEngineer", None, f"/in/{name}", uni)
    page = {"url": f"https://de.{HOST}acme/about", "fetched_at": day(5), "address": "Str. 1, Berlin", "members_text": "1,234 associated members",
            "labels": ["Industry", "Company size", "Founded"], "values": ["Robotics", "51-200 employees", "60 on the network", "2019"],
            "summary_items": ["Berlin", "1.5K followers"], "paragraphs": [" We build robots. "], "employees": [card(1, "Bo", "TU"), card(0, "Al", "TU"), card(2, "Cy", "FU")]}
    old = page | {"fetched_at": day(4), "members_text": "9 associated members"}
    out, issues = pipelines.enrich_profiles(firms, made(spark, "company_pages", [old, page]))
    row = out.collect()
    assert len(row) == 1 and row[0].asDict() == {
        "record_id": "a", "main_university_employees_linkedin": "TU", "n_employees_linkedin": 1234, "founding_year_linkedin": "2019",
        "company_size_linkedin": "51-200 employees", "industry_linkedin": "Robotics", "about_us_linkedin": "We build robots.",
        "employee_list_linkedin": '[{"name":"Al","designation":"Engineer","linkedin_url":"/in/Al"},{"name":"Bo","designation":"Engineer","linkedin_url":"/in/Bo"},'
                                  '{"name":"Cy","designation":"Engineer","linkedin_url":"/in/Cy"}]',
        "startup_address_raw_linkedin": "Str. 1, Berlin", "startup_follower_linkedin": 1500.0, "data_source": ["web", "linkedin"]}
    assert [(r["stated"], r["captured"]) for r in issues.collect()] == [(1234, 3)]
