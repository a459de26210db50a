"""Declared schemas of the raw inputs and a reader that applies them.

Schemas are declared rather than inferred so that a bad export fails loudly at read time and so that
Parquet scans only decode the columns a plan asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
STR_LIST = T.ArrayType(S)

EMPLOYEE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("text", S),
    T.StructField("subtitle", S),
    T.StructField("link", S),
    T.StructField("university", S),
])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "startups": _struct(
        ("record_id", S), ("snapshot_date", T.DateType()), ("loaded_at", TS), ("startup_name", S),
        ("startup_legal_status", S), ("startup_type", S), ("startup_website_merged", S),
        ("website_from_linkedin", S), ("startup_linkedin_url", S), ("startup_region_nuntium", S),
        ("startup_street", S), ("startup_postal", S), ("startup_city", S), ("startup_nuts3_code", S),
        ("startup_maturity", S), ("startup_status", S), ("startup_website_status", S),
        ("date_incorporation_startupdetector", S), ("founding_date_merged", S), ("startup_description", S),
        ("validation_linkedin", S), ("data_source", STR_LIST),
    ),
    "founders": _struct(
        ("founder_record_id", S), ("founder_first_name", S), ("founder_last_name", S),
        ("founder_linkedin_url", S), ("founder_startups", STR_LIST),
        ("startup_name_from_founder_startups", STR_LIST), ("startup_website_from_founder_startups", STR_LIST),
        ("startup_linkedin_url_from_founder_startups", STR_LIST), ("alternative_startup_names", S), ("gender", S),
    ),
    "profiles": _struct(
        ("record_id", S), ("scraped_founder_linkedin_url", S), ("scraped_experience", S),
        ("scraped_education", S), ("scraped_about", S), ("scraped_location", S), ("scraped_skills", S),
        ("scraped_certs", S), ("scraped_honors", S), ("scraped_volunt_exp", S),
        ("scraped_date_last_scraped_linkedin", S), ("ingested_at", TS),
    ),
    "probes": _struct(
        ("probe_id", T.LongType()), ("url", S), ("probed_at", TS), ("attempt", T.IntegerType()),
        ("error_kind", S), ("status_code", T.IntegerType()), ("reason", S), ("first_hop_code", T.IntegerType()),
        ("first_hop_reason", S), ("final_url", S),
    ),
    "imprints": _struct(("hostname", S), ("fetched_at", TS), ("body", S)),
    "web_pages": _struct(("url", S), ("status_code", T.IntegerType()), ("fetched_at", TS), ("html", S)),
    "geocodes": _struct(("query", S), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
                        ("address", S), ("geocoded_at", TS)),
    "translations": _struct(("source_text", S), ("text_en", S), ("source_lang", S), ("translated_at", TS)),
    "company_pages": _struct(
        ("url", S), ("fetched_at", TS), ("name", S), ("address", S), ("members_text", S), ("labels", STR_LIST),
        ("values", STR_LIST), ("summary_items", STR_LIST), ("paragraphs", STR_LIST),
        ("employees", T.ArrayType(EMPLOYEE)),
    ),
    "region_codes": _struct(("nuts3", S), ("code", S), ("ord", T.IntegerType())),
    "universities": _struct(("record_id", S), ("university_name", S), ("alternative_names", S)),
    "vocabularies": _struct(("ord", T.IntegerType()), ("list", S), ("term", S), ("label", S),
                            ("probability", T.DoubleType()), ("samples", T.LongType())),
    "profile_items": _struct(
        ("record_id", S), ("captured_at", TS), ("section", S), ("pos", T.IntegerType()), ("logo_text", S), ("link", S),
        ("group_name", S), ("group_location", S), ("lines", T.ArrayType(_struct(("text", S), ("style", S)))),
        ("description", S),
    ),
    "service_replies": _struct(
        ("service", S), ("query", S), ("replied_at", TS), ("rank", T.IntegerType()), ("url", S), ("title", S), ("country", S),
        ("staff_max", T.IntegerType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()), ("address", S),
        ("text_en", S), ("source_lang", S),
    ),
    "record_edits": _struct(("edit_id", T.LongType()), ("sent_at", TS), ("body", S)),
    "institutions": _struct(("country_name", S), ("name", S), ("division", S), ("short_name", S),
                            ("ord", T.IntegerType())),
}


def table_path(base_dir: str, name: str) -> str:
    """Where a table of the data set lives under ``base_dir``: ``{base_dir}/{name}.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load an exported table by its extension: Parquet, CSV with a header (quoted cells may hold JSON and
    newlines) or JSON lines. Unknown extensions are rejected."""
    lower = path.lower().rstrip("/")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if lower.endswith(".parquet"):
        return reader.parquet(path)
    if lower.endswith(".csv"):
        return reader.options(header=True, multiLine=True, escape='"').csv(path)
    if lower.endswith(".json") or lower.endswith(".jsonl"):
        return reader.json(path)
    raise ValueError(f"unsupported table format: {path}")
