"""Tables of the research data set that combine several jobs: the firm level, universities with the firms of their founders,
and founders made anonymous for sharing. Each takes a session and the folder that holds the tables."""

from __future__ import annotations

import functools
import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.joins import bounded_broadcast, left_lookup
from firmlens.operators import cleaning, companies, teams
from firmlens.operators import education as ed
from firmlens.operators.validation import imputed_status
from firmlens.plans import pipelines
from firmlens.plans.common import Inputs
from firmlens.plans.education_jobs import founder_dataset
from firmlens.sources.views import latest_per_key

#: Combinations of traits are few; beyond this many they are joined by a shuffle.
MAX_COMBINATIONS = 1_000_000


def company_profiles(pages: DataFrame) -> DataFrame:
    """Staff, size, industry, founding year and about text per company profile, by its slug in lower case; the newest capture
    counts, whatever form of the URL it was made under."""
    keyed = companies.latest_pages(pages).withColumn("slug", F.lower(cleaning.profile_key(F.col("url")))).where("slug != ''")
    newest = latest_per_key(keyed, ["slug"], [F.desc("fetched_at"), F.asc("url")])
    facts = companies.company_facts(newest).select(
        "url", "company_size", "industry", "about", companies.whole_year_text(F.col("founded")).cast("int").alias("founding_year"))
    by_place = F.array_sort("employees", lambda a, b: F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))

    def person(card: Column) -> Column:
        name, designation = companies.card_fields(card)
        return F.struct(name.alias("name"), designation.alias("designation"), card["link"].alias("link"))

    staff = newest.select("url", "slug", companies.digits_number(F.col("members_text")).alias("n_employees"), F.transform(by_place, person).alias("employees"))
    return staff.join(facts, "url").join(companies.top_university(newest).select("url", "main_university"), "url", "left")


def firm_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firm level of the data set: website status, address, location, description and, if it was confirmed, the company
    profile of each current firm."""
    i = Inputs(spark, base_dir, reuse=True)
    confirmed = F.col("validation_linkedin").isin("Passed", "Corrected")
    slug = F.when(confirmed, F.lower(cleaning.profile_key(F.col("startup_linkedin_url"))))
    firms = left_lookup(i.firms().select("record_id", slug.alias("_slug")), company_profiles(i.table("company_pages")), "_slug", "slug", skip_blank=True)
    enriched = pipelines.enrich_startups(spark, base_dir).drop("snapshot_date", "alternative_website", "startup_linkedin_url")
    described = pipelines.describe_startups(spark, base_dir).select("record_id", F.col("description_en").alias("startup_website_description"))
    return firms.join(enriched, "record_id", "left").join(described, "record_id", "left").select(
        "record_id", "startup_website_status", "startup_street", "startup_postal", "startup_city", F.col("latitude").alias("startup_latitude"),
        F.col("longitude").alias("startup_longitude"), "startup_nuts3_code", "startup_website_description",
        F.col("main_university").alias("main_university_employees_linkedin"), F.col("n_employees").alias("n_linkedin_employees"),
        F.col("founding_year").alias("founding_year_linkedin"), F.col("company_size").alias("company_size_linkedin"),
        F.col("industry").alias("industry_linkedin"), F.col("about").alias("about_us_linkedin"), F.col("employees").alias("employee_list_linkedin"))


def university_founders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per university the founders who studied there, their current firms, and how many of these are active. Founders and
    firms count once per university."""
    i = Inputs(spark, base_dir, reuse=True)
    founders, universities = i.table("founders"), i.table("universities")
    links = ed.link_universities(i.educations(), universities).select("institution_name", F.explode("university_ids").alias("university"))
    studied = i.educations().select(F.col("record_id").alias("founder_record_id"), "institution_name").join(links, "institution_name")
    members = studied.select("university", "founder_record_id").distinct().join(founders.select("founder_record_id"), "founder_record_id", "left_semi")
    active = (imputed_status(F.col("startup_status"), F.col("startup_website_status")) == "active").alias("active")
    firms = members.join(teams.memberships(founders), "founder_record_id").select("university", "record_id").distinct().join(
        i.firms().select("record_id", active), "record_id")
    counts = [members.groupBy("university").agg(F.count(F.lit(1)).alias("n_founders")),
              firms.groupBy("university").agg(F.count(F.lit(1)).alias("n_startups"), F.count_if("active").alias("n_active"))]
    named = universities.select("record_id", "university_name", F.col("record_id").alias("university"))
    joined = functools.reduce(lambda table, part: table.join(part, "university", "left"), counts, named)
    return joined.select("record_id", "university_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_founders", "n_startups", "n_active")])


def pseudonym(value: Column, key: bytes) -> Column:
    """A keyed digest (HMAC-SHA256) of a text column: the same for equal texts, and of no use without the key."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner = F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in block)), value.cast("binary")), 256)
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in block)), F.unhex(inner)), 256)


@functools.cache
def random_key() -> str:
    """A key that is drawn once and lasts as long as this process."""
    return secrets.token_hex(32)


def anonymize_founders(spark: SparkSession, base_dir: str, key: str | None = None, k: int = 5) -> DataFrame:
    """Founders for sharing: a pseudonym and four traits, all blank where fewer than ``k`` founders share their combination.

    ``key`` makes pseudonyms; it must stay secret, and the same key gives the same ones. Without it the environment variable
    ``PSEUDONYM_KEY`` counts, and without that a key that no later process has, so that its pseudonyms cannot be linked."""
    secret = (key or os.environ.get("PSEUDONYM_KEY") or random_key()).encode()
    traits = ["gender", "highest_education_level", "founding_experience", "work_experience_from"]
    genders = Inputs(spark, base_dir).table("founders").select("founder_record_id", "gender")
    people = founder_dataset(spark, base_dir).join(genders, "founder_record_id").select(
        pseudonym(F.col("founder_record_id"), secret).alias("pseudonym"), "gender", "highest_education_level", "founding_experience",
        (F.floor(F.col("work_experience") / 10) * 10).cast("int").alias("work_experience_from"))
    shared = people.groupBy(*traits).count().where(F.col("count") >= k).select(*[F.col(c).alias(f"_{c}") for c in traits], F.lit(True).alias("_shared"))
    same = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits])
    joined = people.join(bounded_broadcast(shared, MAX_COMBINATIONS), same, "left")
    known = F.col("_shared").isNotNull()
    return joined.select("pseudonym", *[F.when(known, F.col(c)).alias(c) for c in traits], (~known).alias("is_suppressed")).orderBy("pseudonym")
