"""Facts, counts and staff of captured company profile pages, and their export to the firm table.

A captured page is one row with parallel label and value lists and a nested list of employee cards.
Everything here is row-local array work on the newest capture per URL, except the university count,
which is a grouped aggregate over exploded cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions import text as tx
from firmlens.functions.joins import left_lookup
from firmlens.operators.changes import patch_records
from firmlens.operators.cleaning import canonical_profile_url
from firmlens.sources.views import latest_by_time

FACT_LABELS = {
    "website": "Website", "industry": "Industry", "company_size": "Company size", "headquarters": "Headquarters",
    "company_type": "Type", "founded": "Founded", "specialties": "Specialties",
}
ADDRESS_NOT_FOUND = "Address not found"
MAX_EXPORT_CHARS = 100_000
CUT_EXPORT_CHARS = 99_000


def latest_pages(company_pages: DataFrame) -> DataFrame:
    """The newest capture per profile URL."""
    return latest_by_time(company_pages, "url", "fetched_at", F.size("employees").desc(), F.col("name").desc_nulls_last())


def aligned_values(labels: Column, values: Column) -> Column:
    """Values realigned with labels: when there are more values than labels, the one right after the
    ``Company size`` value is a member count and is dropped."""
    idx = F.array_position(labels, "Company size").cast("int")
    shift = (F.size(values) > F.size(labels)) & (idx > 0)
    return F.filter(values, lambda v, i: ~(shift & (i == idx)))


def fact(labels: Column, values: Column, label: str) -> Column:
    pos = F.array_position(labels, label).cast("int")
    return F.when(pos > 0, F.get(values, pos - 1))


def about_text(paragraphs: Column) -> Column:
    """The first paragraph, trimmed; NULL when there is none."""
    return F.when(F.size(paragraphs) > 0, tx.strip_ws(F.get(paragraphs, 0)))


def address_text(address: Column) -> Column:
    return F.coalesce(address, F.lit(ADDRESS_NOT_FOUND))


def fact_columns(labels: Column, values: Column) -> list[Column]:
    """One column per named fact, values realigned with labels first."""
    vals = aligned_values(labels, values)
    return [fact(labels, vals, label).alias(name) for name, label in FACT_LABELS.items()]


def company_facts(pages: DataFrame) -> DataFrame:
    """Named fact columns, first paragraph and address per profile URL."""
    return pages.select("url", *fact_columns(F.col("labels"), F.col("values")),
                        about_text(F.col("paragraphs")).alias("about"), address_text(F.col("address")).alias("address"))


FOLLOWERS = r"(?i)([0-9][0-9,]*(?:\.[0-9]+)?)\s*([KM]?)\s*followers"


def follower_count(items: Column) -> Column:
    """Followers from the first summary item that mentions them; ``K`` and ``M`` scale the number."""
    item = F.get(F.filter(items, lambda s: s.contains("followers")), 0)
    number = F.regexp_replace(F.regexp_extract(item, FOLLOWERS, 1), ",", "").try_cast("double")
    unit = F.upper(F.regexp_extract(item, FOLLOWERS, 2))
    scale = F.when(unit == "K", F.lit(1000.0)).when(unit == "M", F.lit(1000000.0)).otherwise(F.lit(1.0))
    return number * scale


def digits_number(c: Column) -> Column:
    """All digits of a text read as one integer; NULL when there are none."""
    return F.nullif(F.regexp_replace(c, "[^0-9]", ""), F.lit("")).try_cast("long")


def company_counts(pages: DataFrame) -> DataFrame:
    return pages.select("url", follower_count(F.col("summary_items")).alias("followers"),
                        digits_number(F.col("members_text")).alias("n_employees"))


def card_fields(card: Column) -> tuple[Column, Column]:
    lines = F.split(card["text"], "\n")
    return F.get(lines, 0), F.get(lines, 3)


def company_employees(pages: DataFrame) -> DataFrame:
    """One row per employee card: name (line 1), designation (line 4) and link."""
    cards = pages.select("url", F.explode("employees").alias("card"))
    name, designation = card_fields(F.col("card"))
    return cards.select("url", F.col("card.pos").alias("pos"), name.alias("name"), designation.alias("designation"),
                        F.col("card.link").alias("link"))


ANONYMOUS_MEMBER = "LinkedIn Member"


def company_employees_search(pages: DataFrame) -> DataFrame:
    """Employee cards as rows in the search-result form: anonymous members are left out."""
    return company_employees(pages).where(~F.col("name").eqNullSafe(F.lit(ANONYMOUS_MEMBER)))


def top_university(pages: DataFrame) -> DataFrame:
    """The university most cards of a company name; ties go to the smallest name."""
    cards = pages.select("url", F.explode("employees").alias("card")).select("url", F.col("card.university").alias("u"))
    counts = cards.where(F.col("u").isNotNull()).groupBy("url", "u").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("url").agg(F.min_by(F.struct("u", "n"), F.struct((-F.col("n")).alias("k"), F.col("u"))).alias("b"))
    j = pages.select("url").join(best, "url", "left")
    return j.select("url", F.col("b.u").alias("main_university"), F.coalesce(F.col("b.n"), F.lit(0)).cast("long").alias("n_cards"))


def audit_employee_count(pages: DataFrame) -> DataFrame:
    """Profiles whose number of captured cards differs from the stated member count."""
    out = pages.select("url", digits_number(F.col("members_text")).alias("stated"),
                       F.size("employees").cast("long").alias("captured"))
    return out.where(F.col("stated").isNotNull() & (F.col("stated") != F.col("captured")))


def employees_json(employees: Column) -> Column:
    """Cards as a JSON list of ``{name, designation, linkedin_url}``."""
    ordered = F.array_sort(employees, lambda a, b: F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))

    def entry(card: Column) -> Column:
        name, designation = card_fields(card)
        return F.struct(name.alias("name"), designation.alias("designation"), card["link"].alias("linkedin_url"))

    return F.to_json(F.transform(ordered, entry), {"ignoreNullFields": "false"})


def employee_list_json(employees: Column) -> Column:
    """The same, cut to fit a cell of the firm table."""
    text = employees_json(employees)
    return F.when(F.length(text) > MAX_EXPORT_CHARS, F.concat(F.substring(text, 1, CUT_EXPORT_CHARS), F.lit("..."))) \
        .otherwise(text)


def whole_year_text(c: Column) -> Column:
    d = tx.strip_ws(c).try_cast("double")
    return F.when(d.isNotNull() & (d == F.floor(d)), d.cast("long").cast("string"))


def format_company_export(verified_firms: DataFrame, pages: DataFrame, tag: str = "linkedin") -> DataFrame:
    """Profile columns of verified firms, shaped for the firm table."""
    p = pages.select(F.col("url").alias("_purl"), "labels", "values", "employees")
    j = verified_firms.join(p, verified_firms["startup_linkedin_url"] == p["_purl"])
    vals = aligned_values(F.col("labels"), F.col("values"))
    ds = F.coalesce(F.col("data_source"), F.array().cast("array<string>"))
    return j.select("record_id",
                    whole_year_text(fact(F.col("labels"), vals, "Founded")).alias("founding_year_linkedin"),
                    employee_list_json(F.col("employees")).alias("employee_list_linkedin"),
                    F.array_append(ds, F.lit(tag)).alias("data_source"))


EXPORT_COLUMNS = ["founding_year_linkedin", "employee_list_linkedin", "data_source"]


def patch_from_export(firms: DataFrame, export: DataFrame) -> DataFrame:
    """The firm table with the columns of an export written into the rows it names; other firms stay as they are. Columns that
    the firm table lacks are added. Patching again changes nothing."""
    types = dict(export.dtypes)
    table = firms.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in EXPORT_COLUMNS if c not in firms.columns])
    return patch_records(table, export, EXPORT_COLUMNS)


# Tokens dropped from firm names before a profile search (case-sensitive).
SEARCH_DROP_TOKENS = ["GmbH", "UG", "(haftungsbeschränkt)", "Gbr"]


def search_name(name: Column) -> Column:
    """The text a profile search is run with: legal-form tokens dropped."""
    words = F.filter(F.split(tx.strip_ws(name), r"\s+"), lambda w: (w != "") & ~w.isin(*SEARCH_DROP_TOKENS))
    return F.when(name.isNotNull(), F.array_join(words, " "))


def first_hits(replies: DataFrame, country: str = "Germany", max_staff: int = 200) -> DataFrame:
    """Per search text, the first hit of its newest stored search that has its headquarters in ``country`` and at most
    ``max_staff`` staff: ``search_name``, ``found_url`` and ``found_name``. Hits without country or size are passed over;
    ``found_url`` is NULL if none is left, whatever older searches found."""
    fits = (F.col("country") == country) & (F.col("staff_max") <= max_staff)
    hit = F.struct("url", "title")
    searches = replies.where("service = 'search'").groupBy("query", "replied_at").agg(
        F.min_by(hit, F.when(fits & F.col("url").isNotNull(), F.struct("rank", "url"))).alias("hit"))
    newest = searches.groupBy("query").agg(F.max_by(F.struct("hit"), "replied_at").alias("newest"))
    return newest.select(F.col("query").alias("search_name"), F.col("newest.hit.url").alias("found_url"), F.col("newest.hit.title").alias("found_name"))


def unsearched_names(firms: DataFrame, replies: DataFrame) -> DataFrame:
    """Search texts of firms without a profile URL that no stored search covers, with the number of firms behind each. Searches
    without hits leave no reply, so their texts come up again."""
    missing = firms.where(F.coalesce(tx.strip_ws(F.col("startup_linkedin_url")), F.lit("")) == "")
    wanted = missing.groupBy(search_name(F.col("startup_name")).alias("search_name")).agg(F.count(F.lit(1)).alias("n_firms")).where("search_name != ''")
    searched = replies.where("service = 'search'").select(F.col("query").alias("search_name"))
    return wanted.join(searched, "search_name", "left_anti")


def fill_company_url(firms: DataFrame, replies: DataFrame, country: str = "Germany", max_staff: int = 200) -> DataFrame:
    """For firms without a profile URL, the first hit of the stored search for their name, as a canonical profile URL.

    Searches are reduced to one hit per text before the join, so a name shared by many firms never multiplies rows."""
    missing = firms.where(F.coalesce(tx.strip_ws(F.col("startup_linkedin_url")), F.lit("")) == "")
    searched = missing.select("record_id", search_name(F.col("startup_name")).alias("search_name"))
    hits = first_hits(replies, country, max_staff).withColumnRenamed("search_name", "_query")
    return left_lookup(searched, hits, "search_name", "_query", skip_blank=True).select(
        "record_id", "search_name", canonical_profile_url(F.col("found_url")).alias("startup_linkedin_url"), "found_name")
