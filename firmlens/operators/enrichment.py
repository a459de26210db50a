"""Firm enrichment from stored service replies: website status, imprint address, coordinates, region code,
website description and translation.

Every remote call of the original collection scripts is replaced by a join against a table of stored
replies, so a whole enrichment stage is one lazy chain of joins that Spark can plan and re-run.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions import text as tx
from firmlens.functions.joins import bounded_broadcast, left_lookup
from firmlens.operators.cleaning import PROFILE_HOST
from firmlens.sources.views import latest_by_time, latest_per_key

# HTTP codes that count as a reachable website when there was no redirect.
AVAILABLE_CODES = [200, 402, 403, 405, 406]

FAILED_TO_CONNECT = "failed to connect"
NO_GERMAN_ADDRESS = "no german address"
TRANSLATION_FAILED = "Translation Failed"


# ---------------------------------------------------------------- website status

def with_run(probes: DataFrame) -> DataFrame:
    """Adds the calendar month of the probe run and whether the attempt failed to connect."""
    return (probes
            .withColumn("run_month", F.trunc(F.col("probed_at").cast("date"), "month"))
            .withColumn("_failed", F.coalesce(F.col("error_kind") == F.lit(FAILED_TO_CONNECT), F.lit(False))))


def status_label(error_kind: Column, status_code: Column, reason: Column, hop_code: Column,
                 hop_reason: Column) -> Column:
    """Website status text of one resolved probe."""
    return (F.when(error_kind.isNotNull(), error_kind)
            .when(hop_code.isNull() & status_code.isin(*AVAILABLE_CODES), F.lit("website available"))
            .when(hop_code.isNull(), F.concat(status_code.cast("string"), F.lit(" - "), reason))
            .otherwise(F.concat(hop_code.cast("string"), F.lit(" - "), hop_reason)))


def _label_cols() -> list[Column]:
    label = status_label(F.col("error_kind"), F.col("status_code"), F.col("reason"), F.col("first_hop_code"),
                         F.col("first_hop_reason"))
    alternative = F.when(F.col("first_hop_code").isNotNull(), F.col("final_url")).otherwise(F.lit(""))
    return [label.alias("website_status"), alternative.alias("alternative_website")]


# Retry resolution: within a run the first attempt that connected wins, else the first attempt.
def attempt_order() -> list[Column]:
    return [F.col("_failed").asc(), F.col("attempt").asc(), F.col("probe_id").asc()]


def latest_outcomes(probes: DataFrame) -> DataFrame:
    """Per URL the winning probe of its latest monthly run, with every probe column kept."""
    runs = with_run(probes)
    return latest_per_key(runs, ["url"], [F.col("run_month").desc(), *attempt_order()]).drop("_failed")


def site_status(probes: DataFrame) -> DataFrame:
    """Website status label and alternative URL per probed URL, from its latest run with retries resolved."""
    return latest_outcomes(probes).select("url", *_label_cols(), "run_month")


def site_status_history(probes: DataFrame) -> DataFrame:
    """One row per URL and monthly run: its label, whether it changed since the previous run, attempts made.

    The run winner is a grouped ``min_by`` so a URL that recurs in a huge share of rows is pre-aggregated
    on the map side; only one row per URL and month reaches the window."""
    runs = with_run(probes)
    order = F.struct(F.col("_failed"), F.col("attempt"), F.col("probe_id"))
    winner = F.struct(*[F.col(c) for c in ["error_kind", "status_code", "reason", "first_hop_code", "first_hop_reason"]])
    per_run = (runs.groupBy("url", "run_month")
               .agg(F.min_by(winner, order).alias("w"), F.size(F.collect_set("attempt")).alias("attempts")))
    label = status_label(F.col("w.error_kind"), F.col("w.status_code"), F.col("w.reason"), F.col("w.first_hop_code"),
                         F.col("w.first_hop_reason"))
    prev = F.lag("website_status").over(Window.partitionBy("url").orderBy("run_month"))
    return (per_run.select("url", "run_month", label.alias("website_status"), F.col("attempts").cast("int"))
            .withColumn("changed", F.when(prev.isNotNull(), prev != F.col("website_status")))
            .select("url", "run_month", "website_status", "changed", "attempts"))


# ---------------------------------------------------------------- region codes

def region_code_table(region_codes: DataFrame) -> DataFrame:
    """Postal code to NUTS3 lookup: quotes stripped, first listed region per code (the smaller region
    name when a code is listed twice at the same position)."""
    clean = region_codes.select(
        tx.strip_ws(F.regexp_replace("code", "'", "")).alias("code"),
        tx.strip_ws(F.regexp_replace("nuts3", "'", "")).alias("nuts3"), "ord")
    return clean.groupBy("code").agg(F.min_by("nuts3", F.struct("ord", "nuts3")).alias("nuts3"))


def with_region_code(df: DataFrame, region_codes: DataFrame, postal_col: str = "startup_postal",
                     out_col: str = "nuts3_code", max_lookup_rows: int = 2_000_000) -> DataFrame:
    """Adds the NUTS3 region code of ``postal_col`` (trimmed); NULL for a blank code, ``no german address``
    for a code the lookup lacks. The lookup is broadcast once its size is checked, so ``df`` is not shuffled."""
    lookup = bounded_broadcast(region_code_table(region_codes), max_lookup_rows).select(
        F.col("code").alias("_code"), F.col("nuts3").alias("_nuts3"))
    keyed = df.withColumn("_postal", tx.strip_ws(F.col(postal_col)))
    joined = keyed.join(lookup, keyed["_postal"] == lookup["_code"], "left")
    code = (F.when(F.col("_postal").isNull() | (F.col("_postal") == ""), F.lit(None).cast("string"))
            .when(F.col("_code").isNotNull(), F.col("_nuts3"))
            .otherwise(F.lit(NO_GERMAN_ADDRESS)))
    return joined.withColumn(out_col, code).drop("_postal", "_code", "_nuts3")


def region_code_firms(firms: DataFrame, region_codes: DataFrame, max_lookup_rows: int = 2_000_000) -> DataFrame:
    """NUTS3 region code per firm from its trimmed postal code; a miss is ``no german address``."""
    return with_region_code(firms.select("record_id", "startup_postal"), region_codes,
                            max_lookup_rows=max_lookup_rows).select("record_id", "nuts3_code")


# ---------------------------------------------------------------- geocodes

def address_query(street: Column, postal: Column, city: Column) -> Column:
    """``'{street}, {postal} {city}'`` with NULL as blank, spaces collapsed, outer spaces and commas stripped."""
    raw = F.concat(F.coalesce(street, F.lit("")), F.lit(", "), F.coalesce(postal, F.lit("")), F.lit(" "),
                   F.coalesce(city, F.lit("")))
    return F.regexp_replace(tx.collapse_spaces(raw), r"^[ ,]+|[ ,]+$", "")


def latest_geocodes(geocodes: DataFrame) -> DataFrame:
    """The newest reply per query text (larger latitude on equal times)."""
    return latest_by_time(geocodes, "query", "geocoded_at", F.col("latitude").desc_nulls_last())


def geocoder_replies(service_replies: DataFrame) -> DataFrame:
    """The newest reply of the geocoding service per address, in the form of the ``geocodes`` table."""
    reply = F.struct("latitude", "longitude", "address", F.col("replied_at").alias("geocoded_at"))
    newest = F.max_by(reply, F.struct("replied_at", -F.col("rank")))
    return service_replies.where("service = 'geocoder'").groupBy("query").agg(newest.alias("reply")).select("query", "reply.*")


def translator_replies(service_replies: DataFrame) -> DataFrame:
    """Replies of the translation service in the form of the ``translations`` table."""
    return service_replies.where("service = 'translator'").select(
        F.col("query").alias("source_text"), "text_en", "source_lang", F.col("replied_at").alias("translated_at"))


def with_coordinates(df: DataFrame, geocodes: DataFrame, street: str = "startup_street",
                     postal: str = "startup_postal", city: str = "startup_city") -> DataFrame:
    """Adds ``address_query`` and the latitude and longitude of its newest stored geocoder reply (NULL when
    the address is blank or has no reply)."""
    q = df.withColumn("address_query", address_query(F.col(street), F.col(postal), F.col(city)))
    replies = latest_geocodes(geocodes).select(F.col("query").alias("_geo_query"), "latitude", "longitude")
    return left_lookup(q, replies, "address_query", "_geo_query", skip_blank=True).drop("_geo_query")


def geocode_firms(firms: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Coordinates per firm from its address text and the stored geocoder replies."""
    located = with_coordinates(firms.select("record_id", "startup_street", "startup_postal", "startup_city"), geocodes)
    return located.select("record_id", "address_query", "latitude", "longitude")


# ---------------------------------------------------------------- imprints

IMPRINT_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("street", T.StringType()), T.StructField("zip", T.StringType()),
        T.StructField("city", T.StringType())]))),
    T.StructField("social_links", T.ArrayType(T.StringType())),
    T.StructField("_corrupt", T.StringType()),
])


def parse_imprints(imprints: DataFrame) -> DataFrame:
    """Newest reply per host, parsed. ``_bad`` marks bodies that are not valid JSON."""
    latest = latest_by_time(imprints, "hostname", "fetched_at", F.col("body").desc())
    parsed = F.from_json(F.col("body"), IMPRINT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    return latest.withColumn("_j", parsed).withColumn("_bad", F.col("_j").isNull() | F.col("_j._corrupt").isNotNull())


def imprint_addresses(imprints: DataFrame, profile_host: str = PROFILE_HOST) -> tuple[DataFrame, DataFrame]:
    """Address and profile link per host from the newest imprint reply, plus the unparseable replies."""
    parsed = parse_imprints(imprints)
    results = F.when(~F.col("_bad"), F.col("_j.results"))
    first = F.get(results, 0)
    has = F.coalesce(F.size(results) > 0, F.lit(False))
    host = profile_host.replace(".", r"\.")
    link_re = r"^(?:https?:)?//(?:\w+\.)?" + host + r"/(?:company|school)/"
    links = F.when(~F.col("_bad"), F.col("_j.social_links"))
    profile = F.get(F.filter(links, lambda s: s.rlike(link_re)), 0)
    good = parsed.select(
        "hostname",
        F.when(has, first["street"]).alias("street"),
        F.when(has, F.coalesce(first["zip"], F.lit(""))).alias("postal"),
        F.when(has, first["city"]).alias("city"),
        profile.alias("profile_url"))
    bad = parsed.where(F.col("_bad")).select("hostname", "body")
    return good, bad


# ---------------------------------------------------------------- page descriptions

@F.pandas_udf(T.StringType())
def unescape_html(s: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric)."""
    return s.map(lambda v: None if v is None else _html.unescape(v))


# A tag ends at the first ">" outside quotes; a quote only counts after "=".
META_TAG = r"""(?is)<meta\b(?:[^>"'=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+>"""
NAME_IS_DESCRIPTION = r"(?is)(?<![\w-])name\s*=\s*(?:\"description\"|'description')"
CONTENT_DQ = r"(?is)(?<![\w-])content\s*=\s*\"([^\"]*)\""
CONTENT_SQ = r"(?is)(?<![\w-])content\s*=\s*'([^']*)'"


def meta_description(html: Column) -> Column:
    """Content of the first ``<meta name="description">`` tag as written; NULL when absent."""
    tags = F.filter(F.regexp_extract_all(html, F.lit(META_TAG), 0), lambda t: t.rlike(NAME_IS_DESCRIPTION))
    tag = F.get(tags, 0)
    return (F.when(tag.rlike(CONTENT_DQ), F.regexp_extract(tag, CONTENT_DQ, 1))
            .when(tag.rlike(CONTENT_SQ), F.regexp_extract(tag, CONTENT_SQ, 1)))


def page_descriptions(web_pages: DataFrame) -> DataFrame:
    """Description per URL from the newest fetched page, when it answered 200, entities decoded.

    The tag is read where the page is scanned, so that only the short text is shuffled, never the page."""
    found = F.when((F.col("status_code") == 200) & F.col("html").isNotNull(), meta_description(F.col("html")))
    short = web_pages.select("url", "fetched_at", "status_code", F.length("html").alias("size"), found.alias("content"))
    latest = latest_by_time(short, "url", "fetched_at", F.col("status_code").asc(), F.col("size").desc())
    content = F.col("content")
    return latest.select("url", F.when(content.contains("&"), unescape_html(content)).otherwise(content).alias("description"))


GENERATED_SUFFIX = " - automatically generated"


def generated_descriptions(web_pages: DataFrame) -> DataFrame:
    """Description per URL for automatic filling: the content of the first meta description tag that has
    content, at any status, marked as generated; NULL when no tag has content."""
    latest = latest_by_time(web_pages, "url", "fetched_at", F.col("status_code").asc(), F.length("html").desc())
    tags = F.filter(F.regexp_extract_all(F.col("html"), F.lit(META_TAG), 0),
                    lambda t: t.rlike(NAME_IS_DESCRIPTION) & (t.rlike(CONTENT_DQ) | t.rlike(CONTENT_SQ)))
    tag = F.get(tags, 0)
    content = (F.when(tag.rlike(CONTENT_DQ), F.regexp_extract(tag, CONTENT_DQ, 1))
               .when(tag.rlike(CONTENT_SQ), F.regexp_extract(tag, CONTENT_SQ, 1)))
    decoded = F.when(content.contains("&"), unescape_html(content)).otherwise(content)
    return latest.select("url", F.when(decoded != "", F.concat(decoded, F.lit(GENERATED_SUFFIX))).alias("description"))


# ---------------------------------------------------------------- translations

def latest_translations(translations: DataFrame) -> DataFrame:
    return latest_by_time(translations, "source_text", "translated_at", F.col("text_en").desc_nulls_last())


def translate_column(df: DataFrame, text_col: str, translations: DataFrame, out_col: str) -> DataFrame:
    """Attach the stored English text of ``text_col``; ``Translation Failed`` on a miss; NULL stays NULL."""
    tr = latest_translations(translations).select(F.col("source_text").alias("_src"), F.col("text_en").alias("_en"))
    joined = left_lookup(df, tr, text_col, "_src")
    value = F.when(F.col(text_col).isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("_en"), F.lit(TRANSLATION_FAILED)))
    return joined.withColumn(out_col, value).drop("_src", "_en")


def translate_descriptions(firms: DataFrame, translations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """English description per firm, and the distinct descriptions with no stored translation."""
    out = translate_column(firms.select("record_id", "startup_description"), "startup_description",
                           translations, "description_en")
    untranslated = (out.where(F.col("description_en") == F.lit(TRANSLATION_FAILED))
                    .select(F.col("startup_description").alias("text")).distinct())
    return out.select("record_id", "description_en"), untranslated
