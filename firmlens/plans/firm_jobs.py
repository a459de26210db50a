"""Jobs over the firm table and the stored replies about firms. Each takes a session and the folder that
holds the tables, and returns the result DataFrame (lazily; nothing runs until it is written or read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators import changes, cleaning, companies, duplicates, edits, enrichment, validation
from firmlens.plans.common import Inputs


def current_startups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per firm its row of the latest snapshot, all columns as stored."""
    return Inputs(spark, base_dir).firms()


def derive_site_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join keys of each firm website: with and without scheme, domain, host and first host label."""
    return cleaning.derive_site_keys(Inputs(spark, base_dir).firms())


def derive_profile_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical company profile URL and slug per current firm."""
    return cleaning.derive_profile_keys(Inputs(spark, base_dir).firms())


def split_legal_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each firm name split into name and legal form at the first legal-form word."""
    return cleaning.split_legal_form(Inputs(spark, base_dir).firms())


def strip_legal_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A trailing legal form moved from the firm name into the legal status."""
    return cleaning.strip_legal_suffix(Inputs(spark, base_dir).firms())


def clean_company_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two match keys per firm name: without legal-form tokens, and without bracketed spans."""
    return cleaning.clean_company_names(Inputs(spark, base_dir).firms())


def clean_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly cleaned description per current firm: white space folded, only ASCII letters, spaces, dots and
    commas kept."""
    return cleaning.clean_descriptions(Inputs(spark, base_dir).firms())


def tag_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each firm's source list with the source tag appended when absent."""
    return cleaning.tag_sources(Inputs(spark, base_dir).firms())


def filter_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current firms whose description names a keyword as a whole word, with the keywords found."""
    return cleaning.filter_keywords(Inputs(spark, base_dir).firms())


def select_crawlable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current firms whose website is worth an imprint lookup, with the host to look up."""
    return cleaning.select_crawlable(Inputs(spark, base_dir).firms())


def verify_company_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passed when a firm's website and its profile's website share the first host label, else Failed."""
    return cleaning.verify_company_site(Inputs(spark, base_dir).firms())


def select_verified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current firms with a confirmed profile match; a missing website is taken from the profile."""
    return cleaning.select_verified(Inputs(spark, base_dir).firms())


def impute_startup_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing firm type, maturity, region and status filled by the default rules."""
    return validation.impute_startup_fields(Inputs(spark, base_dir).firms())


def site_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Website status label and alternative URL per probed URL from its latest monthly run, retries resolved."""
    return enrichment.site_status(Inputs(spark, base_dir).table("probes"))


def site_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly website status per URL, and whether it changed since the previous run."""
    return enrichment.site_status_history(Inputs(spark, base_dir).table("probes"))


def reconcile_websites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated website per current firm from the redirect outcomes of its own and its profile's URL."""
    i = Inputs(spark, base_dir)
    return validation.reconcile_websites(i.firms(), i.table("probes"))


def startup_issue_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per current firm and failed validation rule, judged on the original values."""
    i = Inputs(spark, base_dir)
    return validation.startup_issue_log(i.firms(), i.table("probes"))


def firm_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of current firms per region, website status label and imputed status."""
    i = Inputs(spark, base_dir)
    return validation.firm_health_report(i.firms(), i.table("probes"))


def validate_startups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrected firm table of the validation pass (the issue log is its second output)."""
    i = Inputs(spark, base_dir)
    table, _issues = validation.validate_startups(i.firms(), i.table("probes"))
    return table


def validation_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """The issue log of the validation pass: one row per firm and failed rule, with the corrected firm name."""
    i = Inputs(spark, base_dir)
    _table, issues = validation.validate_startups(i.firms(), i.table("probes"))
    return issues


def region_code_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postal code to NUTS3 lookup: quotes stripped, the first listed region per code."""
    return enrichment.region_code_table(Inputs(spark, base_dir).table("region_codes"))


def region_code_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """NUTS3 region code per current firm from its postal code."""
    i = Inputs(spark, base_dir)
    return enrichment.region_code_firms(i.firms(), i.table("region_codes"))


def geocode_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates per current firm from its address text and the newest stored geocoder reply."""
    i = Inputs(spark, base_dir)
    return enrichment.geocode_firms(i.firms(), enrichment.geocoder_replies(i.table("service_replies")))


def imprint_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street, postal code, city and profile link per host from its newest imprint reply."""
    good, _bad = enrichment.imprint_addresses(Inputs(spark, base_dir).table("imprints"))
    return good


def page_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Website description per fetched page from its meta description tag."""
    return enrichment.page_descriptions(Inputs(spark, base_dir).table("web_pages"))


def translate_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """English text of each current firm's description from the stored translations."""
    i = Inputs(spark, base_dir)
    out, _untranslated = enrichment.translate_descriptions(i.firms(), i.table("translations"))
    return out


def diff_keys(spark: SparkSession, base_dir: str, old_date: str | None = None, new_date: str | None = None) -> DataFrame:
    """Firms added or removed between two snapshots; by default the two latest."""
    s = Inputs(spark, base_dir).table("startups")
    if old_date is None or new_date is None:
        old_date, new_date = changes.last_two_snapshot_dates(s)
    return changes.diff_keys(s, old_date, new_date)


def diff_snapshots(spark: SparkSession, base_dir: str, old_date: str | None = None,
                   new_date: str | None = None) -> DataFrame:
    """Change events between two snapshots; by default the two latest."""
    s = Inputs(spark, base_dir).table("startups")
    if old_date is None or new_date is None:
        old_date, new_date = changes.last_two_snapshot_dates(s)
    return changes.diff_snapshots(s, old_date, new_date)


def snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change events for every pair of consecutive snapshot dates, tagged with the newer date."""
    return changes.snapshot_changes(Inputs(spark, base_dir).table("startups"))


def merge_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """All snapshots merged in date order into one firm table; a missing incoming value never clears a stored one."""
    return changes.merge_snapshots(Inputs(spark, base_dir).table("startups"))


def company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named facts (website, industry, size, headquarters, type, founding year, specialties), about text and
    address per company profile."""
    return companies.company_facts(companies.latest_pages(Inputs(spark, base_dir).table("company_pages")))


def company_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follower count and stated headcount per company profile."""
    return companies.company_counts(companies.latest_pages(Inputs(spark, base_dir).table("company_pages")))


def company_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee cards per company profile as rows: name, designation and link."""
    return companies.company_employees(companies.latest_pages(Inputs(spark, base_dir).table("company_pages")))


def top_university(spark: SparkSession, base_dir: str) -> DataFrame:
    """The university most staff cards of a company name, with its count."""
    return companies.top_university(companies.latest_pages(Inputs(spark, base_dir).table("company_pages")))


def audit_employee_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company profiles whose number of captured staff cards differs from the stated member count."""
    return companies.audit_employee_count(companies.latest_pages(Inputs(spark, base_dir).table("company_pages")))


def format_company_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile columns of confirmed firms shaped for the firm table: founding year, staff list and source tag."""
    i = Inputs(spark, base_dir)
    verified = i.firms().where(F.col("validation_linkedin").isin("Passed", "Corrected"))
    return companies.format_company_export(verified, companies.latest_pages(i.table("company_pages")))


def patch_company_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current firm table with founding year, staff list and source tag of confirmed company profiles written in."""
    return companies.patch_from_export(Inputs(spark, base_dir).firms(), format_company_export(spark, base_dir))


def apply_record_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current firm table after all stored change and create requests, with the number of requests per firm."""
    i = Inputs(spark, base_dir)
    return edits.apply_edits(i.firms(), i.table("record_edits"))


def rejected_record_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change and create requests that were not applied, with the reason."""
    i = Inputs(spark, base_dir)
    return edits.rejected_edits(i.firms(), i.table("record_edits"))


def duplicate_startups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of current firms that are probably one firm under several record ids, for manual review."""
    return duplicates.duplicate_firms(Inputs(spark, base_dir).firms())


def startup_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a firm's name, website, place and status stayed the same over the snapshots."""
    return changes.startup_history(Inputs(spark, base_dir).table("startups"))


def startup_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firms of each founding year over the snapshots: listed, active, dead, newly dead and gone."""
    return changes.startup_cohorts(Inputs(spark, base_dir).table("startups"))
