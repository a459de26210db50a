"""Tables of the data set: composed from other jobs, checked against plain Python."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from firmlens.plans import catalog, datasets
from firmlens.plans.common import Inputs


@pytest.fixture(params=["sf_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def rows(spark, tables, job, key="record_id"):
    return {row[key]: row for row in catalog.JOBS[job](spark, tables).collect()}


def test_firm_level(spark, tables):
    firms = Inputs(spark, tables).firms().collect()
    found = rows(spark, tables, "firm_dataset")
    enriched, described, keys = (rows(spark, tables, job) for job in ("enrich_startups", "describe_startups", "derive_profile_keys"))
    facts, counts, top = (rows(spark, tables, job, "url") for job in ("company_facts", "company_counts", "top_university"))
    staff = defaultdict(list)
    for row in catalog.JOBS["company_employees"](spark, tables).collect():
        staff[row["url"]].append((row["pos"], row["name"], row["designation"], row["link"]))
    newest = {}
    for page in Inputs(spark, tables).table("company_pages").select("url", "fetched_at").collect():
        slug = page["url"].split("/company/")[-1].split("/")[0].split("?")[0].lower() if "/company/" in page["url"] else None
        if slug and (slug not in newest or (page["fetched_at"], newest[slug][1]) > (newest[slug][0], page["url"])):
            newest[slug] = (page["fetched_at"], page["url"])
    assert len(found) == len(firms) and any(row["n_linkedin_employees"] for row in found.values())
    for firm in firms:
        row, firm_id = found[firm["record_id"]], firm["record_id"]
        assert (row["startup_website_status"], row["startup_city"], row["startup_latitude"], row["startup_nuts3_code"]) == tuple(
            enriched[firm_id][c] for c in ("startup_website_status", "startup_city", "latitude", "startup_nuts3_code"))
        assert row["startup_website_description"] == described[firm_id]["description_en"]
        slug = (keys[firm_id]["slug"] or "").lower()
        url = newest[slug][1] if firm["validation_linkedin"] in ("Passed", "Corrected") and slug in newest else None
        if url is None:
            assert row["employee_list_linkedin"] is None and row["industry_linkedin"] is None
            continue
        founded = facts[url]["founded"]
        assert (row["main_university_employees_linkedin"], row["n_linkedin_employees"], row["founding_year_linkedin"], row["company_size_linkedin"], row["about_us_linkedin"]) == (
            top[url]["main_university"], counts[url]["n_employees"], int(founded) if founded and founded.strip().isdigit() else None, facts[url]["company_size"], facts[url]["about"])
        assert [tuple(person) for person in row["employee_list_linkedin"]] == [person[1:] for person in sorted(staff[url], key=lambda person: person[0])]


def test_universities_of_founders(spark, tables):
    i = Inputs(spark, tables)
    links = {r["institution_name"]: r["university_ids"] or [] for r in catalog.JOBS["link_universities"](spark, tables).collect()}
    startups = {r["founder_record_id"]: set(r["founder_startups"] or []) for r in i.table("founders").collect()}
    status = {r["record_id"]: r["startup_status"] for r in catalog.JOBS["impute_startup_fields"](spark, tables).collect()}
    people = defaultdict(set)
    for row in catalog.JOBS["decode_educations"](spark, tables).collect():
        for university in links.get(row["institution_name"], []):
            if row["record_id"] in startups:
                people[university].add(row["record_id"])
    found = rows(spark, tables, "university_founders")
    assert len(found) == i.table("universities").count() and any(row["n_active"] for row in found.values())
    for university, row in found.items():
        firms = {firm for founder in people[university] for firm in startups[founder] if firm in status}
        assert (row["n_founders"], row["n_startups"], row["n_active"]) == (len(people[university]), len(firms), sum(status[firm] == "active" for firm in firms))


def test_founders_for_sharing(spark, tables):
    ids = [r[0] for r in Inputs(spark, tables).table("founders").select("founder_record_id").collect()]
    shared = datasets.anonymize_founders(spark, tables, key="made up for the test", k=4)
    people = shared.collect()
    traits = lambda r: (r["gender"], r["highest_education_level"], r["founding_experience"], r["work_experience_from"])
    assert shared.columns == ["pseudonym", "gender", "highest_education_level", "founding_experience", "work_experience_from", "is_suppressed"]
    by_name = {hmac.new(b"made up for the test", i.encode(), hashlib.sha256).hexdigest(): i for i in ids}
    assert sorted(by_name) == [r["pseudonym"] for r in people] and len(people) == len(ids)
    assert min(Counter(traits(r) for r in people if not r["is_suppressed"]).values()) >= 4
    gender = {r["founder_record_id"]: r["gender"] for r in Inputs(spark, tables).table("founders").collect()}
    levels = rows(spark, tables, "founder_dataset", "founder_record_id")
    full = {i: (gender[i], r["highest_education_level"], r["founding_experience"], None if r["work_experience"] is None else int(r["work_experience"] // 10 * 10)) for i, r in levels.items()}
    sizes = Counter(full.values())
    for row in people:
        own = full[by_name[row["pseudonym"]]]
        assert (traits(row), row["is_suppressed"]) == ((own, False) if sizes[own] >= 4 else ((None,) * 4, True))


def test_pseudonyms_without_a_key_last_for_one_process(spark, sf_dir, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    names = lambda: {r[0] for r in datasets.anonymize_founders(spark, sf_dir).select("pseudonym").collect()}
    first = names()
    assert names() == first
    datasets.random_key.cache_clear()  # as in another process
    assert not names() & first


def test_every_listing_lies_in_one_period(spark, tables):
    startups = Inputs(spark, tables).table("startups")
    history = catalog.JOBS["startup_history"](spark, tables)
    assert history.agg(F.sum("n_snapshots")).first()[0] == startups.select("record_id", "snapshot_date").distinct().count()
