"""Stored requests to change or create firms, applied to the firm table.

A request is JSON text ``{"id": text, "fields": {column: text or null}}``. It is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITABLE = ["startup_name", "startup_website_merged", "startup_postal", "startup_city", "startup_status", "validation_linkedin"]


def read_edits(edits: DataFrame, columns: list[str] = EDITABLE) -> DataFrame:
    """``edits`` with ``target`` (the firm's id; a new one if the request names none), ``creates``, ``fields`` (column to
    value) and ``fault`` (why the request is not valid in itself, else NULL)."""
    doc = F.try_parse_json("body")
    kind = lambda v: F.coalesce(F.schema_of_variant(v), F.lit("VOID"))
    parsed = edits.withColumn("_doc", doc).select(
        *edits.columns, F.try_variant_get("_doc", "$.id", "variant").alias("_id"),
        F.try_variant_get("_doc", "$.fields", "map<string,variant>").alias("_fields"))
    wrong_value = F.exists(F.map_values("_fields"), lambda v: ~kind(v).isin("STRING", "VOID"))
    unknown = F.size(F.array_except(F.map_keys("_fields"), F.array(*[F.lit(c) for c in columns]))) > 0
    creates = kind(F.col("_id")) == "VOID"
    return parsed.select(
        *edits.columns,
        F.when(creates, F.concat(F.lit("new-"), F.col("edit_id"))).otherwise(F.try_variant_get("_id", "$", "string")).alias("target"),
        creates.alias("creates"),
        F.transform_values("_fields", lambda _, v: F.try_variant_get(v, "$", "string")).alias("fields"),
        F.when(F.col("_fields").isNull() | ~kind(F.col("_id")).isin("STRING", "VOID"), F.lit("not a request"))
        .when(unknown, F.lit("unknown column")).when(wrong_value, F.lit("value is not text")).alias("fault"))


def apply_edits(firms: DataFrame, edits: DataFrame, columns: list[str] = EDITABLE) -> DataFrame:
    """The firm table after all accepted requests: per firm and column the value of the newest request that names it,
    else the stored one. Requests are reduced to one row per firm before they meet the firms, so a firm that is edited
    very often costs no more than others."""
    valid = read_edits(edits, columns).where("fault IS NULL")
    order = F.struct("sent_at", "edit_id")
    newest = [F.max_by(F.struct(F.col("fields")[c].alias("value")), F.when(F.map_contains_key("fields", c), order)).alias(f"_{c}")
              for c in columns]
    changes = valid.groupBy("target", "creates").agg(F.count(F.lit(1)).alias("_edits"), *newest)
    value = lambda c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value"))
    stored = firms.select("record_id", *columns).join(
        changes.where("NOT creates"), F.col("record_id") == F.col("target"), "left").select(
        "record_id", *[F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) for c in columns],
        F.coalesce("_edits", F.lit(0)).cast("long").alias("n_edits"))
    created = changes.where("creates").select(
        F.col("target").alias("record_id"), *[value(c).alias(c) for c in columns], F.col("_edits").alias("n_edits"))
    return stored.unionByName(created)


def rejected_edits(firms: DataFrame, edits: DataFrame, columns: list[str] = EDITABLE) -> DataFrame:
    """The requests that ``apply_edits`` leaves out: ``edit_id``, ``body`` and ``reason``."""
    read = read_edits(edits, columns)
    faulty = read.where("fault IS NOT NULL").select("edit_id", "body", F.col("fault").alias("reason"))
    homeless = read.where("fault IS NULL AND NOT creates").join(
        firms.select(F.col("record_id").alias("target")), "target", "left_anti").select("edit_id", "body", F.lit("unknown firm").alias("reason"))
    return faulty.unionByName(homeless)
