"""Work and education features of founders whose histories are made up for the tests and worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from frames import rows_of
from firmlens.plans import catalog, education_jobs, founder_jobs
from firmlens.plans.common import Inputs
from firmlens.sources.tables import SCHEMAS

EMPLOYER = "https://www.proflink.example/company/"


def cell(rows):
    """A history as profiles store it: each field with its values by position."""
    return json.dumps({field: {str(i): row.get(field) for i, row in enumerate(rows)} for field in rows[0]})


JOBS = [
    {"institution_name": "Robotera GmbH", "position_title": "Co-Founder", "from_date": "Jan 2020", "to_date": "Present", "location": "Berlin", "institution_linkedin_url": EMPLOYER + "robotera"},
    {"institution_name": "Robotera", "position_title": "Founder", "from_date": "Jul 2019", "to_date": "Jan 2020", "location": "Remote, Paris", "institution_linkedin_url": None},
    {"institution_name": "Career Break", "position_title": "Sabbatical", "from_date": "Jan 2019", "to_date": "Jul 2019", "location": None, "institution_linkedin_url": None},
    {"institution_name": "Zyxwas", "position_title": "Founder", "from_date": "Jan 2015", "to_date": "Jan 2017", "location": "Wien", "institution_linkedin_url": None},
    {"institution_name": "Big Motors", "position_title": "Engineer", "from_date": "2013", "to_date": "Jan 2016", "location": "Stuttgart", "institution_linkedin_url": EMPLOYER + "big-motors"},
]
DEGREES = [
    {"institution_name": "Universität Stuttgart", "degree": "Master of Science - Informatik", "from_date": "Oct 2010", "to_date": "Oct 2012"},
    {"institution_name": "Hochschule Aalen", "degree": "Bachelor of Engineering, Maschinenbau", "from_date": "Oct 2007", "to_date": "Apr 2011"},
]


@pytest.fixture(scope="module")
def tables(spark, sf_dir, tmp_path_factory):
    """A folder of tables with four founders; fixed lookups come from the test data."""
    folder = str(tmp_path_factory.mktemp("founders"))
    founder = {"startup_name_from_founder_startups": ["Robotera UG"], "founder_first_name": "Al", "founder_last_name": "Be"}
    profile = {"scraped_founder_linkedin_url": "https://www.proflink.example/in/al", "scraped_date_last_scraped_linkedin": "2024-05-01", "ingested_at": dt.datetime(2024, 5, 2)}
    rows = {
        "founders": [founder | {"founder_record_id": "f1"}, {"founder_record_id": "f2"}, founder | {"founder_record_id": "f3"}, founder | {"founder_record_id": "f4"}],
        "profiles": [profile | {"record_id": "f1", "scraped_experience": cell(JOBS), "scraped_education": cell(DEGREES)},
                     profile | {"record_id": "f1", "scraped_experience": cell(JOBS[4:]), "scraped_education": "{}", "scraped_date_last_scraped_linkedin": "2024-01-01"},
                     profile | {"record_id": "f2", "scraped_experience": cell(JOBS), "scraped_education": "{}"},
                     profile | {"record_id": "f3", "scraped_experience": cell(JOBS[4:]), "scraped_education": "{}"}],
        "geocodes": [{"query": "Wien", "address": "Wien, Österreich", "geocoded_at": dt.datetime(2024, 1, 1)},
                     {"query": "Stuttgart", "address": "Stuttgart, Deutschland", "geocoded_at": dt.datetime(2024, 1, 1)},
                     {"query": "Remote, Paris", "address": "Paris, France", "geocoded_at": dt.datetime(2024, 1, 1)}],
        "translations": [],
        "institutions": [{"country_name": "Germany", "name": "Universität Stuttgart", "ord": 1}, {"country_name": "Austria", "name": "Hochschule Aalen", "ord": 2}],
        "universities": [{"record_id": "u1", "university_name": "Universität Stuttgart", "alternative_names": ""}],
    }
    for name, of_table in rows.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in of_table], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    Inputs(spark, sf_dir).table("vocabularies").write.parquet(os.path.join(folder, "vocabularies.parquet"))
    return folder


def test_twelve_work_features(spark, tables):
    rows = {r["record_id"]: r.asDict() for r in founder_jobs.career_features(spark, tables).collect()}
    assert rows["f1"] == {
        "record_id": "f1", "p_founder_at_startup_check": "founder_at_startup", "p_worked_abroad": "has_worked_abroad", "p_serial_founder": "serial",
        "p_date_became_a_founder": "Jan 2015", "p_date_became_a_serial_founder": "Jul 2019", "p_founder_end_date": "Present",
        "current_company": "Robotera GmbH", "current_position": "Co-Founder",
        "total_work_time": (4 * 12 + 59) / 12,  # 2013 to 2016 and to January 2017, then July 2019 to June 2024
        "p_company_before_founding": "Big Motors", "p_company_before_founding_linkedin_url": EMPLOYER + "big-motors", "p_position_before_founding": "Engineer"}
    unset = dict.fromkeys(rows["f1"])
    assert rows["f2"] == unset | {"record_id": "f2", "p_worked_abroad": "has_worked_abroad"}  # no known name of the startup
    assert rows["f3"] == unset | {"record_id": "f3", "p_founder_at_startup_check": "startup_missing_in_experience", "p_worked_abroad": "has_not_worked_abroad",
                                  "current_company": "Big Motors", "current_position": "Engineer", "total_work_time": 3.0}
    assert rows["f4"] == unset | {"record_id": "f4"} and len(rows) == 4


def test_seventeen_education_features(spark, tables):
    rows = {r["record_id"]: r.asDict() for r in education_jobs.education_features(spark, tables).collect()}
    assert rows["f1"] == {
        "record_id": "f1", "p_all_education_levels": ["Masters", "Bachelors"], "p_all_education_countries": ["Germany", "Austria"],
        "p_all_degree_descriptions": json.dumps({"Masters": DEGREES[0]["degree"], "Bachelors": DEGREES[1]["degree"]}, separators=(",", ":"), ensure_ascii=False),
        "p_degree_abroad": "has_degree_abroad", "p_study_time": 5.0, "p_detected_higher_education_institution": "University",
        "p_bachelor_education_country": "Austria", "p_bachelor_study_area": "Engineering", "p_bachelor_institution_type": "Hochschule",
        "p_masters_education_country": "Germany", "p_masters_study_area": "Computer science", "p_masters_institution_type": "University",
        "p_phd_education_country": None, "p_phd_study_area": None, "p_phd_institution_type": None,
        "p_all_higher_institutions": '["Universität Stuttgart","Hochschule Aalen"]', "p_all_linkable_higher_institutions": ["u1"]}
    assert all(rows[f] == dict.fromkeys(rows["f1"]) | {"record_id": f} for f in ("f2", "f3", "f4"))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_work_features_agree_with_the_jobs_for_each(spark, request, folder):
    """Read off the marked jobs in one go, the features equal those of the separate jobs."""
    tables = request.getfixturevalue(folder)
    features = founder_jobs.career_features(spark, tables).cache()
    named = catalog.JOBS["build_aliases"](spark, tables).where(F.size("aliases") > 0).select(F.col("founder_record_id").alias("record_id"))
    for job in ("verify_founder", "serial_founder", "founding_dates", "last_role_at_startup", "current_position", "total_work_time", "job_before_founding"):
        alone = catalog.JOBS[job](spark, tables).join(named, "record_id", "left_semi")
        values = [c for c in alone.columns if c != "record_id"]
        unset = features.select("record_id", *values).join(alone, "record_id", "left_anti")
        assert rows_of(alone) == rows_of(features.select("record_id", *values).join(alone.select("record_id").distinct(), "record_id", "left_semi")), job
        assert unset.where(F.coalesce(*[F.col(c).cast("string") for c in values]).isNotNull()).count() == 0, job
    features.unpersist()
