"""Whole jobs (the enrichment, description, profile search, company-profile and profile-capture passes, each
one lazy chain of joins over the stored replies), the gender, profile-search and side-output jobs they use,
the keyed firm table, and the writers that persist results.

Every job takes ``(spark, base_dir)`` and returns its result DataFrame. The ``write_*`` functions persist a
result so that re-running a job for the same date replaces exactly that date's output (dynamic partition
overwrite), which makes every job safe to retry after a lost executor or a failed run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions import text as tx
from firmlens.functions.joins import left_lookup
from firmlens.operators import changes, cleaning, companies, enrichment, founders
from firmlens.operators.cleaning import PROFILE_HOST
from firmlens.operators.timeline import AS_OF
from firmlens.plans.common import Inputs
from firmlens.sources import views


def _as_of_date(as_of: str | _dt.date) -> Column:
    day = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return F.lit(day)


# ---------------------------------------------------------------- single-source jobs

def founder_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated gender per founder from the first name, by name statistics learned from the
    self-reported genders of the other founders (each founder's own report is held out)."""
    i = Inputs(spark, base_dir)
    statistics = i.table("vocabularies").where("list = 'first name'").select(
        F.col("term").alias("first_name"), F.col("label").alias("gender"), "probability", F.col("samples").alias("count"))
    return founders.founder_gender(i.table("founders"), statistics)


def name_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-name gender statistics learned from the founders' self-reported genders."""
    return founders.name_statistics(Inputs(spark, base_dir).table("founders"))


def quarantine_imprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest imprint replies per host that are not valid JSON, kept apart from the address table."""
    _good, bad = enrichment.imprint_addresses(Inputs(spark, base_dir).table("imprints"))
    return bad


def untranslated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct firm descriptions with no stored English translation: the work list for the translator."""
    i = Inputs(spark, base_dir)
    _out, untranslated = enrichment.translate_descriptions(i.firms(), i.table("translations"))
    return untranslated


def fill_company_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """For firms without a profile URL, the first hit of the newest stored search for the firm name, within the home country
    and at most 200 staff."""
    i = Inputs(spark, base_dir)
    return companies.fill_company_url(i.firms(), i.table("service_replies"))


def unsearched_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of firms without a profile URL that were never searched for, with the firms behind each: the work list of the
    profile search."""
    i = Inputs(spark, base_dir)
    return companies.unsearched_names(i.firms(), i.table("service_replies"))


# ---------------------------------------------------------------- firm enrichment

def enrich_firms(firms: DataFrame, probes: DataFrame, imprints: DataFrame, geocodes: DataFrame,
                 region_codes: DataFrame, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Website status, imprint address and profile link, coordinates and region code per firm.

    The imprint reply of a crawlable firm's host overwrites street, postal code and city (a reply without
    results keeps the stored address); its profile link fills a missing profile URL. Coordinates and
    region code are then derived from the possibly updated address. Every stage is a lookup that keeps
    the firm rows as they are (no join back by firm id). Returns the enriched firms and the imprint
    replies that could not be parsed."""
    status = enrichment.site_status(probes).select(F.col("url").alias("_url"), "website_status", "alternative_website")
    f = left_lookup(firms, status, "startup_website_merged", "_url").drop("_url")

    replies, bad = enrichment.imprint_addresses(imprints)
    host = F.lower(F.regexp_replace("hostname", r"^(?i)www\.", ""))
    # One reply per host as the firm table writes it; a host stored with and without www. counts once.
    replies = views.latest_per_key(replies.withColumn("_host", host), ["_host"], [F.col("hostname").asc()]).select(
        "_host", F.col("street").alias("_street"), F.col("postal").alias("_postal"), F.col("city").alias("_city"),
        F.col("profile_url").alias("_profile"))
    f = f.withColumn("_crawl", cleaning.crawl_host(F.col("startup_website_merged"), F.coalesce("website_status", "startup_website_status")))
    f = left_lookup(f, replies, "_crawl", "_host", skip_blank=True)
    has_reply = F.col("_street").isNotNull() | F.col("_city").isNotNull() | F.col("_postal").isNotNull()
    f = f.select(
        "*",
        F.when(has_reply, F.col("_street")).otherwise(F.col("startup_street")).alias("street"),
        F.when(has_reply, F.col("_postal")).otherwise(F.col("startup_postal")).alias("postal"),
        F.when(has_reply, F.col("_city")).otherwise(F.col("startup_city")).alias("city"),
        F.coalesce(F.when(tx.strip_ws(F.col("startup_linkedin_url")) != "", F.col("startup_linkedin_url")),
                   F.col("_profile")).alias("profile_url"))

    f = enrichment.with_coordinates(f, geocodes, "street", "postal", "city")
    f = enrichment.with_region_code(f, region_codes, "postal")
    return f.select(
        "record_id", _as_of_date(as_of).alias("snapshot_date"),
        F.coalesce(F.col("website_status"), F.col("startup_website_status")).alias("startup_website_status"),
        F.col("alternative_website"),
        F.col("street").alias("startup_street"), F.col("postal").alias("startup_postal"),
        F.col("city").alias("startup_city"), F.col("profile_url").alias("startup_linkedin_url"),
        "latitude", "longitude", F.col("nuts3_code").alias("startup_nuts3_code")), bad


def enrich_startups(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whole firm enrichment of the current firm table, stamped with the snapshot date ``as_of``."""
    i = Inputs(spark, base_dir)
    geocodes = i.table("geocodes").unionByName(enrichment.geocoder_replies(i.table("service_replies")))
    out, _bad = enrich_firms(i.firms(), i.table("probes"), i.table("imprints"), geocodes, i.table("region_codes"), as_of)
    return out


# ---------------------------------------------------------------- descriptions

def describe_firms(firms: DataFrame, web_pages: DataFrame, translations: DataFrame,
                   as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Cleaned website description and its English text per firm, plus the texts with no stored
    translation. The page is the newest capture of the firm's website URL as written in the firm table."""
    pages = enrichment.page_descriptions(web_pages)
    f = firms.select("record_id", "startup_website_merged")
    j = left_lookup(f, pages, "startup_website_merged", "url")
    cleaned = j.select("record_id", cleaning.clean_description_strict(F.col("description")).alias("website_description"))
    out = enrichment.translate_column(cleaned, "website_description", translations, "description_en")
    untranslated = (out.where(F.col("description_en") == F.lit(enrichment.TRANSLATION_FAILED))
                    .select(F.col("website_description").alias("text")).distinct())
    return out.select("record_id", _as_of_date(as_of).alias("snapshot_date"), "website_description",
                      "description_en"), untranslated


def describe_startups(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whole description job over the current firm table."""
    i = Inputs(spark, base_dir)
    translations = i.table("translations").unionByName(enrichment.translator_replies(i.table("service_replies")))
    out, _untranslated = describe_firms(i.firms(), i.table("web_pages"), translations, as_of)
    return out


# ---------------------------------------------------------------- company profiles

def profile_slug(url: Column, profile_host: str = PROFILE_HOST) -> Column:
    """Slug of a company profile URL in any of its written forms (with or without scheme, subdomain or
    trailing path); NULL when the URL is not a company profile."""
    host = profile_host.replace(".", r"\.")
    pattern = r"(?:^|//|\.)" + host + r"/company/([\p{L}0-9_.%-]+)"
    return F.nullif(F.regexp_extract(url, pattern, 1), F.lit(""))


def pages_by_slug(pages: DataFrame) -> DataFrame:
    """Newest capture per profile slug (profiles captured under several URL forms count once)."""
    keyed = pages.withColumn("slug", profile_slug(F.col("url"))).where(F.col("slug").isNotNull())
    return views.latest_by_time(keyed, "slug", "fetched_at", F.col("url").asc())


def find_profiles(firms: DataFrame, pages: DataFrame, replies: DataFrame) -> DataFrame:
    """Profile URL per firm (the stored one, else the first hit of a stored search for its name) and the check of the
    profile's website against the firm's own website."""
    stored = F.when(tx.strip_ws(F.col("startup_linkedin_url")) != "", F.col("startup_linkedin_url"))
    # Firms without a stored profile look their cleaned name up in the searches (one row per search text).
    hits = companies.first_hits(replies).select(F.col("search_name").alias("_query"), F.col("found_url").alias("_found"))
    keyed = firms.withColumn("_key", F.when(stored.isNull(), companies.search_name(F.col("startup_name"))))
    f = left_lookup(keyed, hits, "_key", "_query", skip_blank=True)
    f = f.select("record_id", "startup_website_merged", F.coalesce(stored, F.col("_found")).alias("profile_url"),
                 F.when(stored.isNotNull(), F.lit("stored")).when(F.col("_found").isNotNull(), F.lit("search"))
                 .alias("profile_source"))
    f = f.withColumn("slug", profile_slug(F.col("profile_url")))
    site = companies.company_facts(pages_by_slug(pages)).select(F.col("url").alias("_page"), "website")
    site = site.withColumn("_slug", profile_slug(F.col("_page")))
    j = left_lookup(f, site, "slug", "_slug")
    own, prof = F.col("startup_website_merged"), F.col("website")
    ok = own.isNotNull() & prof.isNotNull() & (cleaning.site_label(own) == cleaning.site_label(prof))
    canonical = F.when(F.col("slug").isNotNull(), F.concat(F.lit(f"https://www.{PROFILE_HOST}/company/"), F.col("slug")))
    return j.select("record_id", F.coalesce(canonical, F.col("profile_url")).alias("startup_linkedin_url"),
                    "profile_source", F.col("website").alias("website_from_linkedin"),
                    F.when(ok, F.lit("Passed")).otherwise(F.lit("Failed")).alias("validation_linkedin"))


def find_company_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole profile search over the current firm table."""
    i = Inputs(spark, base_dir)
    return find_profiles(i.firms(), i.table("company_pages"), i.table("service_replies"))


def enrich_profiles(firms: DataFrame, pages: DataFrame, tag: str = "linkedin") -> tuple[DataFrame, DataFrame]:
    """Nine profile columns for firms whose profile match was confirmed, with the source tag added, and
    the issue rows of profiles whose captured staff disagrees with the stated member count."""
    verified = firms.where(F.col("validation_linkedin").isin("Passed", "Corrected")).select(
        "record_id", "data_source", profile_slug(F.col("startup_linkedin_url")).alias("slug"))
    latest = pages_by_slug(pages)
    # Facts and counts are read off each page row; only the university count needs a grouped aggregate.
    page = latest.select("url", "slug", "labels", "values", "employees",
                         *companies.fact_columns(F.col("labels"), F.col("values")),
                         companies.about_text(F.col("paragraphs")).alias("about"),
                         companies.address_text(F.col("address")).alias("address"),
                         companies.follower_count(F.col("summary_items")).alias("followers"),
                         companies.digits_number(F.col("members_text")).alias("n_employees"))
    page = page.join(companies.top_university(latest), "url", "left")
    j = verified.join(page, "slug")
    vals = companies.aligned_values(F.col("labels"), F.col("values"))
    ds = F.coalesce(F.col("data_source"), F.array().cast("array<string>"))
    tagged = F.when(F.array_contains(ds, F.lit(tag)), ds).otherwise(F.array_append(ds, F.lit(tag)))
    out = j.select(
        "record_id",
        F.col("main_university").alias("main_university_employees_linkedin"),
        F.col("n_employees").alias("n_employees_linkedin"),
        companies.whole_year_text(companies.fact(F.col("labels"), vals, "Founded")).alias("founding_year_linkedin"),
        F.col("company_size").alias("company_size_linkedin"),
        F.col("industry").alias("industry_linkedin"),
        cleaning.clean_description_light(F.col("about")).alias("about_us_linkedin"),
        companies.employees_json(F.col("employees")).alias("employee_list_linkedin"),
        F.col("address").alias("startup_address_raw_linkedin"),
        F.col("followers").alias("startup_follower_linkedin"),
        tagged.alias("data_source"))
    issues = companies.audit_employee_count(latest.join(verified.select("slug").distinct(), "slug"))
    return out, issues


def enrich_company_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole company-profile job over the current firm table."""
    i = Inputs(spark, base_dir)
    out, _issues = enrich_profiles(i.firms(), i.table("company_pages"))
    return out


# ---------------------------------------------------------------- founder profile capture

EXPERIENCE_OUT = ["institution_name", "institution_linkedin_url", "from_date", "to_date", "position_title", "location",
                  "timeline_text", "duration_years", "duration_margin", "text_description"]
EDUCATION_OUT = ["institution_name", "institution_linkedin_url", "from_date", "to_date", "degree", "timeline_text",
                 "duration_years", "duration_margin", "text_description"]
VOLUNTEER_OUT = ["institution_name", "institution_linkedin_url", "from_date", "to_date", "field", "position_title"]
NONE_GIVEN = "None given"


def _entries(m: Column, fields: list[str]) -> Column:
    """History entries of a parsed column-oriented cell (a map of maps), in position order, as structs."""
    keys = F.array_distinct(F.flatten(F.transform(F.map_values(m), lambda inner: F.map_keys(inner))))
    ordered = F.array_sort(F.filter(F.transform(keys, lambda k: k.try_cast("int")), lambda k: k.isNotNull()))
    return F.transform(ordered, lambda k: F.struct(*[
        F.try_element_at(F.try_element_at(m, F.lit(f)), k.cast("string")).alias(f) for f in fields]))


def _encode(entries: Column, fields: list[str]) -> Column:
    """Entries back to column-oriented JSON ``{field: {"0": value, ...}}`` numbered from 0; ``{}`` when none."""
    keys = F.transform(entries, lambda e, i: i.cast("string"))
    cols = F.struct(*[F.map_from_arrays(keys, F.transform(entries, lambda e: e[f])).alias(f) for f in fields])
    return F.when(F.size(entries) > 0, F.to_json(cols)).otherwise(F.lit("{}"))


def _no_search_link(entries: Column) -> Column:
    """Links to search pages are not profile links: they are blanked."""
    return F.transform(entries, lambda e: e.withField(
        "institution_linkedin_url",
        F.when(~F.coalesce(e["institution_linkedin_url"].contains("/search/"), F.lit(False)),
               e["institution_linkedin_url"])))


def _list_text(items: Column) -> Column:
    """A list of texts written as JSON, which can be read back whatever quotes they hold; ``None given`` when empty or
    missing."""
    return F.when(F.coalesce(F.size(items), F.lit(0)) > 0, F.to_json(items)).otherwise(F.lit(NONE_GIVEN))


def _json_or_none(cell: Column) -> Column:
    parsed = F.from_json(cell, "map<string,map<string,string>>")
    return F.when(F.coalesce(F.size(parsed), F.lit(0)) > 0, F.to_json(parsed)).otherwise(F.lit(NONE_GIVEN))


def person_url(url: Column, profile_host: str = PROFILE_HOST) -> Column:
    """Canonical person profile URL: ``https://www.<host>/in/<slug>``; other text passes unchanged."""
    host = profile_host.replace(".", r"\.")
    slug = F.regexp_extract(url, r"(?:^|//|\.)" + host + r"/in/([\p{L}0-9_.%-]+)", 1)
    return F.when(slug != "", F.concat(F.lit(f"https://www.{profile_host}/in/"), slug)).otherwise(url)


def assemble_profiles(profiles: DataFrame) -> DataFrame:
    """One dated profile row per founder from the captured rows: the latest successful capture, or the
    latest failure for founders never captured successfully.

    Work history loses career breaks, links to search pages are blanked, positions are renumbered from
    0, and empty skills, certificates, honours and volunteering read ``None given``. All of it is row-local
    array work on one row per founder: the only shuffle is the one that picks that row."""
    failed = F.col("scraped_founder_linkedin_url") == F.lit(views.FAILED_CAPTURE)
    latest = views.latest_per_key(profiles, ["record_id"], [
        failed.asc(), F.col("scraped_date_last_scraped_linkedin").desc(), F.col("ingested_at").desc(),
        F.col("scraped_experience").desc_nulls_last()])
    # Each cell is parsed once here; the array work below reads the parsed columns.
    parsed = latest.select("*", *[F.from_json(F.col(c), views.HISTORY_CELL).alias(f"_{c}")
                                  for c in ["scraped_experience", "scraped_education", "scraped_volunt_exp"]],
                           F.from_json(F.col("scraped_skills"), "array<string>").alias("_skills"))
    jobs = F.filter(_no_search_link(_entries(F.col("_scraped_experience"), EXPERIENCE_OUT)),
                    lambda e: ~F.coalesce(e["institution_name"].contains("Career Break"), F.lit(False)))
    schools = _no_search_link(_entries(F.col("_scraped_education"), EDUCATION_OUT))
    volunteering = _no_search_link(_entries(F.col("_scraped_volunt_exp"), VOLUNTEER_OUT))
    skills = F.col("_skills")
    ok = ~failed
    return parsed.select(
        "record_id",
        F.when(ok, person_url(F.col("scraped_founder_linkedin_url"))).otherwise(F.lit(views.FAILED_CAPTURE))
        .alias("scraped_founder_linkedin_url"),
        F.when(ok, _encode(jobs, EXPERIENCE_OUT)).alias("scraped_experience"),
        F.when(ok, _encode(schools, EDUCATION_OUT)).alias("scraped_education"),
        F.when(ok, tx.strip_ws(F.col("scraped_about"))).alias("scraped_about"),
        F.when(ok, F.col("scraped_location")).alias("scraped_location"),
        F.when(ok, _list_text(skills)).alias("scraped_skills"),
        F.when(ok, _json_or_none(F.col("scraped_certs"))).alias("scraped_certs"),
        F.when(ok, _json_or_none(F.col("scraped_honors"))).alias("scraped_honors"),
        F.when(ok, F.when(F.size(volunteering) > 0, _encode(volunteering, VOLUNTEER_OUT))
               .otherwise(F.lit(NONE_GIVEN))).alias("scraped_volunt_exp"),
        "scraped_date_last_scraped_linkedin")


def assemble_founder_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole capture job: one dated, re-encoded profile row per founder."""
    return assemble_profiles(Inputs(spark, base_dir).table("profiles"))


# ---------------------------------------------------------------- keyed firm table

def upsert_snapshot(spark: SparkSession, table_dir: str, snapshot_rows: DataFrame,
                    columns: list[str] = changes.MERGED_COLUMNS) -> DataFrame:
    """Apply snapshot rows to the stored firm table under ``table_dir`` and return the current table (one row per firm,
    plain values).

    Each value is stored with the date it was seen, and readers take the newest of each, so a call only adds its own rows.
    Applying snapshots in any order, or one again after a failed run, gives the same table."""
    incoming = changes.stamped(snapshot_rows, columns)
    incoming.write.mode("append").parquet(table_dir)
    return plain_firm_table(changes.merge_stamped(spark.read.schema(incoming.schema).parquet(table_dir), columns), columns)


def plain_firm_table(state: DataFrame, columns: list[str] = changes.MERGED_COLUMNS) -> DataFrame:
    return state.select("record_id", *[F.col(f"{c}.v").alias(c) for c in columns], "last_snapshot_date")


# ---------------------------------------------------------------- writers

def write_dated(df: DataFrame, path: str, date_col: str = "snapshot_date", fmt: str = "parquet") -> None:
    """Write a dated result partitioned by ``date_col``; re-running for a date replaces only that date."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col)
     .format(fmt).save(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a working table (such as the current firm table) with a new version."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_lookup(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a small lookup (such as postal code to region) as one file, so that readers can broadcast it
    after a cheap size check."""
    df.coalesce(1).write.mode("overwrite").format(fmt).save(path)


def write_log(df: DataFrame, path: str, column: str, run_date: str | _dt.date, fmt: str = "parquet") -> None:
    """Write the rows of one run to a log partitioned by ``run_date`` and ``column`` (issue logs by rule). A run that is
    repeated replaces its own rows, also where it now has fewer; other dates stay."""
    df.write.mode("overwrite").partitionBy(column).format(fmt).save(f"{path.rstrip('/')}/run_date={run_date}")
