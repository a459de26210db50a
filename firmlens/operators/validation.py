"""Rule-based validation of the firm table: imputed defaults, reconciled websites and issue logs.

All rules are judged on the original values in a single projection; the issue log is one table with a
``rule`` column instead of one file per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.joins import left_lookup
from firmlens.operators.cleaning import site_label, strip_legal_suffix_cols
from firmlens.operators.enrichment import latest_outcomes, site_status

DEFAULT_REGION = "Baden-Württemberg"

# Website-status fragments that mark a firm as dead when its status is unknown (case-sensitive, as recorded,
# including the misspelt 503 text).
DEAD_MARKERS = ["failed to connect", "missing url", "not available", "redirect error", "500", "404 - not found",
                "404 - Not Found", "404 not found", "404 - Unknown site", "503 service unavailbale"]


def has_any(c: Column, markers: list[str]) -> Column:
    hit = F.lit(False)
    for m in markers:
        hit = hit | F.coalesce(c.contains(m), F.lit(False))
    return hit


def unknown_status(c: Column) -> Column:
    return c.isNull() | c.isin("unknown", "Unknown")


def imputed_status(status: Column, site_status_col: Column, markers: list[str] = DEAD_MARKERS) -> Column:
    return F.when(unknown_status(status),
                  F.when(has_any(site_status_col, markers), F.lit("dead")).otherwise(F.lit("active"))).otherwise(status)


def imputed_region(region: Column, nuts3: Column, default: str = DEFAULT_REGION) -> Column:
    in_home = F.coalesce(nuts3.contains("DE1"), F.lit(False))
    return (F.when(region.isNull(), F.lit(default))
            .when((F.lower(region) == "unknown") & in_home, F.lit(default))
            .otherwise(region))


def imputed_type(c: Column) -> Column:
    return F.coalesce(c, F.lit("classic"))


def imputed_maturity(maturity: Column, incorporated: Column) -> Column:
    return F.coalesce(maturity, F.when(incorporated.isNotNull(), F.lit("incorporated")).otherwise(F.lit("startup_project")))


def impute_startup_fields(firms: DataFrame) -> DataFrame:
    """Default type, maturity, region and status for firms that lack them."""
    return firms.select(
        "record_id",
        imputed_type(F.col("startup_type")).alias("startup_type"),
        imputed_maturity(F.col("startup_maturity"), F.col("date_incorporation_startupdetector")).alias("startup_maturity"),
        imputed_region(F.col("startup_region_nuntium"), F.col("startup_nuts3_code")).alias("startup_region_nuntium"),
        imputed_status(F.col("startup_status"), F.col("startup_website_status")).alias("startup_status"),
    )


def _outcome_cols(prefix: str) -> list[Column]:
    return [F.col("url").alias(f"{prefix}_url"), F.col("error_kind").alias(f"{prefix}_err"),
            F.col("first_hop_code").alias(f"{prefix}_hop"), F.col("final_url").alias(f"{prefix}_final")]


def with_outcomes(firms: DataFrame, probes: DataFrame, which: tuple[str, ...] = ("o1", "o2", "rd")) -> DataFrame:
    """Firm rows with the latest probe outcome of their own URL (``o1_*``), of their profile's website
    (``o2_*``) and of their own URL with a scheme added (``rd_*``), each attached by a lookup that keeps the
    firm rows; the probe outcomes are computed once. ``which`` names the lookups a caller needs."""
    outcomes = latest_outcomes(probes)
    site = F.col("startup_website_merged")
    f = firms.withColumn("url1", site).withColumn("url2", F.col("website_from_linkedin")).withColumn(
        "_probe_url", F.when(site.rlike(r"(?i)^https?://"), site).otherwise(F.concat(F.lit("https://"), site)))
    for prefix, key in (("o1", "url1"), ("o2", "url2"), ("rd", "_probe_url")):
        if prefix in which:
            f = left_lookup(f, outcomes.select(*_outcome_cols(prefix)), key, f"{prefix}_url")
    return f


def reconciled_website() -> Column:
    """The validated website of a row from ``with_outcomes``."""
    fail1 = F.col("o1_url").isNull() | F.col("o1_err").isNotNull()
    fail2 = F.col("o2_url").isNull() | F.col("o2_err").isNotNull()
    final1 = F.when(F.col("o1_hop").isNotNull(), F.col("o1_final")).otherwise(F.col("url1"))
    final2 = F.when(F.col("o2_hop").isNotNull(), F.col("o2_final")).otherwise(F.col("url2"))
    differ = ~site_label(final1).eqNullSafe(site_label(final2))
    return (F.when(fail1 | fail2, F.col("url1"))
            .when(differ & F.coalesce(F.col("o2_hop") == 301, F.lit(False)), final2)
            .otherwise(final1))


def issue_hits() -> Column:
    """The ``(rule, detail)`` hits of a row from ``with_outcomes``, judged on the original values."""
    address = (F.col("startup_name").isNull() | F.col("startup_city").isNull() | F.col("startup_postal").isNull()
               | F.col("startup_nuts3_code").isNull() | F.col("startup_region_nuntium").isNull())
    status = unknown_status(F.col("startup_status")) & has_any(F.col("startup_website_status"), DEAD_MARKERS)
    founding = (F.col("date_incorporation_startupdetector").isNull() | F.col("founding_date_merged").isNull()
                | F.col("startup_legal_status").isNotNull())
    description = F.col("startup_description").isNull()
    redirect = F.coalesce(F.col("rd_hop").isin(301, 308) & F.col("rd_final").startswith("http"), F.lit(False))
    none = F.lit(None).cast("string")

    def hit(cond: Column, rule: str, detail: Column = none) -> Column:
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), detail.alias("detail")))

    hits = F.array(hit(address, "address"), hit(status, "status"), hit(founding, "founding_year"),
                   hit(description, "description"), hit(redirect, "redirect", F.col("rd_final")))
    return F.filter(hits, lambda h: h.isNotNull())


def reconcile_websites(firms: DataFrame, probes: DataFrame) -> DataFrame:
    """Validated website per firm from the latest probe outcomes of its own URL and its profile's URL."""
    return with_outcomes(firms, probes, ("o1", "o2")).select("record_id",
                                                              reconciled_website().alias("q_validation_website"))


def issue_rules(firms: DataFrame, probes: DataFrame) -> DataFrame:
    """Per firm an array of ``(rule, detail)`` hits, judged on the original values."""
    return with_outcomes(firms, probes, ("rd",)).select("record_id", "startup_name", issue_hits().alias("_hits"))


def startup_issue_log(firms: DataFrame, probes: DataFrame) -> DataFrame:
    """One row per firm and failed rule."""
    return (issue_rules(firms, probes)
            .select("record_id", "startup_name", F.explode("_hits").alias("h"))
            .select("record_id", F.col("h.rule").alias("rule"), "startup_name", F.col("h.detail").alias("detail")))


def firm_health_report(firms: DataFrame, probes: DataFrame) -> DataFrame:
    """Count of current firms per imputed region, website status label and imputed status."""
    status = site_status(probes).select(F.col("url").alias("_u"), F.col("website_status").alias("_label"))
    j = left_lookup(firms, status, "startup_website_merged", "_u")
    return (j.select(imputed_region(F.col("startup_region_nuntium"), F.col("startup_nuts3_code")).alias("region"),
                     F.coalesce(F.col("_label"), F.lit("unprobed")).alias("website_status"),
                     imputed_status(F.col("startup_status"), F.col("startup_website_status")).alias("status"))
            .groupBy("region", "website_status", "status").agg(F.count(F.lit(1)).alias("n_firms")))


def validate_startups(firms: DataFrame, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole validation pass: seven corrected columns per firm, and the issue log.

    Columns: the reconciled website, region, type, maturity, status, and name and legal status after a
    trailing legal form is moved. Every rule reads the original values. Issue rows carry the corrected
    name, as the log is read next to the corrected table."""
    name, legal = strip_legal_suffix_cols(F.col("startup_name"), F.col("startup_legal_status"))
    # One row set feeds both outputs: the corrected table and the issue log, no join back by firm id.
    rows = with_outcomes(firms, probes).select(
        "record_id",
        imputed_region(F.col("startup_region_nuntium"), F.col("startup_nuts3_code")).alias("startup_region_nuntium"),
        imputed_type(F.col("startup_type")).alias("startup_type"),
        imputed_maturity(F.col("startup_maturity"), F.col("date_incorporation_startupdetector")).alias("startup_maturity"),
        imputed_status(F.col("startup_status"), F.col("startup_website_status")).alias("startup_status"),
        name.alias("startup_name"), legal.alias("startup_legal_status"),
        reconciled_website().alias("q_validation_website"), issue_hits().alias("_hits"))
    table = rows.drop("_hits")
    issues = (rows.select("record_id", "startup_name", F.explode("_hits").alias("h"))
              .select("record_id", F.col("h.rule").alias("rule"), "startup_name", F.col("h.detail").alias("detail")))
    return table, issues
