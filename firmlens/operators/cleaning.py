"""Cleaning and key derivation over the firm and founder tables.

Each operator takes a DataFrame and returns one, built from column expressions only: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions import text as tx

# Legal-form words that start the legal part of a firm name (whole words, case ignored).
LEGAL_WORDS = ["gmbh", "ggmbh", "tgu", "ug", "gbr", "ag", "inc", "ohg", "kg", "ltd"]

# Trailing legal forms moved out of firm names (case-sensitive).
LEGAL_SUFFIXES = ["GmbH", "gmbH", "gmbh", "gGmbH", "ggmbH", "ggmbh", "AG", "Inc", "inc", "GbR", "Ltd", "UG", "e.V."]

# Tokens dropped from firm names to build a match key (case ignored).
LEGAL_TOKENS = ["GmbH", "UG", "(haftungsbeschränkt)", "Gbr", "AG", "KG"]

# Keywords searched in firm descriptions by default.
DEFAULT_KEYWORDS = ["platform", "energy", "software"]

PROFILE_HOST = "proflink.example"


def site_host(url: Column) -> Column:
    """Host of a website: no scheme, ``www.``, user, port or path."""
    domain = F.regexp_extract(tx.without_scheme(tx.strip_ws(url)), r"^(?:www\.)?([^/]*)", 1)
    return F.regexp_extract(domain, r"^(?:[^@]*@)?([^:]*)", 1)


def derive_site_keys(firms: DataFrame, url_col: str = "startup_website_merged") -> DataFrame:
    """Join keys of a website column: with and without scheme, domain, host and first host label."""
    u = tx.strip_ws(F.col(url_col))
    no_scheme = tx.without_scheme(u)
    domain = F.regexp_extract(no_scheme, r"^(?:www\.)?([^/]*)", 1)
    host = site_host(F.col(url_col))
    return (firms.where(F.col(url_col).isNotNull())
            .select("record_id",
                    tx.with_scheme(u).alias("with_scheme"),
                    no_scheme.alias("without_scheme"),
                    domain.alias("domain"),
                    host.alias("host"),
                    tx.first_label(host).alias("first_label")))


def _profile_pattern(profile_host: str) -> str:
    return profile_host.replace(".", r"\.") + r"/company/([\p{L}0-9_.%-]+)"


def profile_key(url: Column, profile_host: str = PROFILE_HOST) -> Column:
    """Slug of a company profile URL; ``''`` where there is none."""
    return F.regexp_extract(url, _profile_pattern(profile_host), 1)


def canonical_profile_url(url: Column, profile_host: str = PROFILE_HOST) -> Column:
    """``https://www.<host>/company/<slug>`` for any written form of a company profile URL; NULL for other text."""
    return F.when(profile_key(url, profile_host) != "", F.concat(F.lit(f"https://www.{profile_host}/company/"), profile_key(url, profile_host)))


def derive_profile_keys(firms: DataFrame, url_col: str = "startup_linkedin_url",
                        profile_host: str = PROFILE_HOST) -> DataFrame:
    """Canonical company profile URL and its slug. Scheme and subdomain may be missing; anything after the slug is dropped."""
    c = F.col(url_col)
    pattern = _profile_pattern(profile_host)
    slug = profile_key(c, profile_host)
    found = c.rlike(pattern)
    blank = tx.strip_ws(c) == ""
    canonical = F.when(blank, F.lit("")).when(found, F.concat(F.lit(f"https://www.{profile_host}/company/"), slug))
    return firms.select("record_id", canonical.alias("canonical_url"),
                        F.when(blank, F.lit("")).when(found, slug).alias("slug"))


def split_legal_form(firms: DataFrame, name_col: str = "startup_name", words: list[str] = LEGAL_WORDS) -> DataFrame:
    """Split a firm name at the first legal-form word after its start; the form runs to the end."""
    c = F.col(name_col)
    pattern = r"(?is)^(.+?)(\b(?:" + "|".join(words) + r")\b.*)?$"
    blank = c.isNull() | (tx.strip_ws(c) == "")
    name = tx.strip_ws(F.regexp_extract(c, pattern, 1))
    form = F.nullif(F.regexp_extract(c, pattern, 2), F.lit(""))
    return firms.select("record_id", F.when(~blank, name).alias("name"), F.when(~blank, form).alias("legal_form"))


def strip_legal_suffix_cols(name: Column, legal: Column, suffixes: list[str] = LEGAL_SUFFIXES) -> tuple[Column, Column]:
    """Name and legal status after moving a trailing ``' ' + suffix`` from the name to the status."""
    pattern = r"(?s)^(.*) (" + "|".join(tx.regex_escape(s) for s in suffixes) + r")\z"
    hit = F.coalesce(name.rlike(pattern), F.lit(False))
    return (F.when(hit, F.regexp_extract(name, pattern, 1)).otherwise(name),
            F.when(hit, F.regexp_extract(name, pattern, 2)).otherwise(legal))


def strip_legal_suffix(firms: DataFrame) -> DataFrame:
    name, legal = strip_legal_suffix_cols(F.col("startup_name"), F.col("startup_legal_status"))
    return firms.select("record_id", name.alias("startup_name"), legal.alias("startup_legal_status"))


def name_without_legal_tokens(c: Column, tokens: list[str] = LEGAL_TOKENS) -> Column:
    words = F.filter(F.split(c, r"\s+"), lambda w: (w != "") & ~tx.any_equal_ignore_case(w, tokens))
    return F.when(c.isNotNull(), F.array_join(words, " "))


def clean_company_names(firms: DataFrame) -> DataFrame:
    """Two match keys per firm name: without legal-form tokens, and without bracketed spans."""
    c = F.col("startup_name")
    return firms.select("record_id", name_without_legal_tokens(c).alias("name_no_legal"),
                        tx.remove_brackets(c).alias("name_no_brackets"))


def clean_description_strict(c: Column) -> Column:
    """White space runs become one space; then only ASCII letters, white space, '.' and ',' stay."""
    spaced = F.regexp_replace(c, r"(?U)\s+", " ")
    kept = F.regexp_replace(spaced, r"[^a-zA-Z\s.,]", "")
    return tx.blank_sentinels(kept)


def clean_description_light(c: Column) -> Column:
    """Newlines become spaces and repeated spaces collapse."""
    return tx.collapse_spaces(F.regexp_replace(c, r"[\r\n]+", " "))


def cap_words(c: Column) -> Column:
    """Upper-case the first character of every word and leave the rest as is (unlike ``initcap``)."""
    parts = F.split(c, " ")
    return F.array_join(F.transform(parts, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                               F.substring(w, 2, 1 << 30))), " ")


def clean_descriptions(firms: DataFrame) -> DataFrame:
    return firms.select("record_id", clean_description_strict(F.col("startup_description")).alias("description_clean"))


def tag_sources(firms: DataFrame, tag: str = "linkedin", only_if_absent: bool = True) -> DataFrame:
    """Append ``tag`` to the ``data_source`` list (NULL is empty), by default only when it is absent."""
    ds = F.coalesce(F.col("data_source"), F.array().cast("array<string>"))
    present = F.coalesce(F.array_contains(ds, F.lit(tag)), F.lit(False))
    tagged = F.when(present & F.lit(only_if_absent), ds).otherwise(F.array_append(ds, F.lit(tag)))
    return firms.select("record_id", tagged.alias("data_source"))


def filter_keywords(firms: DataFrame, keywords: list[str] = DEFAULT_KEYWORDS,
                    text_col: str = "startup_description") -> DataFrame:
    """Firms whose text holds any keyword as a whole word, with the distinct keywords found."""
    words = list(dict.fromkeys(keywords))
    c = F.col(text_col)
    hits = F.array(*[F.when(c.rlike(tx.word_pattern([w])), F.lit(w)) for w in words])
    matched = F.filter(hits, lambda x: x.isNotNull())
    return (firms.where(c.rlike(tx.word_pattern(words)))
            .select("record_id", matched.alias("matched")))


def crawl_host(site: Column, status: Column) -> Column:
    """Host to look up in the imprint service (lower-cased, no scheme, user, ``www.``, port or path), or NULL
    when the firm has no website or its last status is ``failed to connect``."""
    keep = site.isNotNull() & ~status.eqNullSafe(F.lit("failed to connect"))
    return F.when(keep, F.lower(tx.url_host(tx.strip_ws(site))))


def select_crawlable(firms: DataFrame) -> DataFrame:
    """Firms with a website whose last status is not ``failed to connect`` (unknown status passes)."""
    site = F.col("startup_website_merged")
    keep = site.isNotNull() & ~F.col("startup_website_status").eqNullSafe(F.lit("failed to connect"))
    host = F.lower(tx.url_host(tx.strip_ws(site)))
    return firms.where(keep).select("record_id", host.alias("host"))


def site_label(url: Column) -> Column:
    """First host label after scheme, surrounding white space, user and ``www.``; case kept."""
    return F.regexp_extract(tx.without_scheme(tx.strip_ws(url)), r"^(?:[^@/]*@)?(?:www\.)?([^:/?.]*)", 1)


def verify_company_site(firms: DataFrame) -> DataFrame:
    """``Passed`` when the firm's website and its profile's website share the first host label."""
    own, prof = F.col("startup_website_merged"), F.col("website_from_linkedin")
    ok = own.isNotNull() & prof.isNotNull() & (site_label(own) == site_label(prof))
    return firms.select("record_id", F.when(ok, F.lit("Passed")).otherwise(F.lit("Failed")).alias("validation"))


def select_verified(firms: DataFrame, marks: tuple[str, ...] = ("Passed", "Corrected")) -> DataFrame:
    """Firms whose profile match was confirmed; a missing website is filled from the profile."""
    return (firms.where(F.col("validation_linkedin").isin(*marks))
            .select("record_id", "startup_linkedin_url",
                    F.coalesce("startup_website_merged", "website_from_linkedin").alias("website")))
