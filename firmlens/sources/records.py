"""Reading and writing the table formats around the jobs: delimited lookup files, keyed JSON documents,
record envelopes of the hosted firm table, and conforming a table to a declared set of columns.

All of it is DataFrame work: nothing is collected, and file order, where it matters, becomes a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions import text as tx


def scan_region_codes(spark: SparkSession, path: str) -> DataFrame:
    """A ``;``-separated ``NUTS3;CODE`` file with a header, read as text (leading zeros kept) and with
    single quotes stripped. ``ord`` keeps the file order: Spark numbers rows by split and position, and
    splits of one file follow its byte order."""
    raw = (spark.read.options(header=True, sep=";", quote="'").schema("nuts3 string, code string").csv(path))
    return raw.select(F.regexp_replace(F.trim("nuts3"), "'", "").alias("nuts3"),
                      F.regexp_replace(F.trim("code"), "'", "").alias("code"),
                      F.monotonically_increasing_id().alias("ord"))


def _flatten(schema: T.StructType, prefix: str) -> list[Column]:
    cols = []
    for field in schema.fields:
        name = f"{prefix}.{field.name}"
        if isinstance(field.dataType, T.StructType):
            cols += _flatten(field.dataType, name)
        else:
            cols.append(F.col(name).alias(name.split(".", 1)[1]))
    return cols


def flatten_keyed_json(df: DataFrame, json_col: str, element: T.StructType) -> DataFrame:
    """A JSON document ``{key: [object, ...]}`` per row as one row per object: the key in ``index`` and the
    object's fields as columns, nested fields with dotted names. A key with an empty list keeps one row."""
    parsed = df.select(F.explode(F.from_json(F.col(json_col), T.MapType(T.StringType(), T.ArrayType(element))))
                       .alias("index", "items"))
    rows = parsed.select("index", F.explode_outer("items").alias("o"))
    return rows.select("index", *_flatten(element, "o"))


REGISTRY_ITEM = T.StructType([T.StructField("name", T.StringType()), T.StructField("division", T.StringType()),
                              T.StructField("shortName", T.StringType())])


def flatten_registry(df: DataFrame, json_col: str, stride: int = 1_000_000) -> DataFrame:
    """A registry document ``{country: [{name, division, shortName}, ...]}`` as rows ``country_name, name,
    division, short_name, ord``; ``ord`` is the registry order (country position, then item position)."""
    doc = F.from_json(F.col(json_col), T.MapType(T.StringType(), T.ArrayType(REGISTRY_ITEM)))
    countries = df.select(F.posexplode(F.map_entries(doc)).alias("cpos", "entry"))
    items = countries.select("cpos", F.col("entry.key").alias("country_name"),
                             F.posexplode("entry.value").alias("ipos", "item"))
    return items.select("country_name", F.col("item.name").alias("name"), F.col("item.division").alias("division"),
                        F.col("item.shortName").alias("short_name"),
                        (F.col("cpos").cast("long") * stride + F.col("ipos")).alias("ord"))


def union_lookups(*tables: DataFrame) -> DataFrame:
    """Ordered union of lookup tables: rows of the first table come first, then the second, and so on;
    missing columns are NULL. ``ord`` continues across tables so that "first row wins" still holds."""
    out = None
    for rank, t in enumerate(tables):
        inner = t["ord"] if "ord" in t.columns else F.monotonically_increasing_id()
        ranked = t.withColumn("ord", F.struct(F.lit(rank).alias("table"), inner.cast("long").alias("row")))
        out = ranked if out is None else out.unionByName(ranked, allowMissingColumns=True)
    return out


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns in declared order: present ones cast to their type, absent ones as typed NULL."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
                       .alias(f.name) for f in schema.fields])


def blank_sentinels(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every string cell equal to a placeholder (``' '``, ``'None'``, ``'nan'``, ``'[]'``) becomes ``''``."""
    names = columns or [n for n, t in df.dtypes if t == "string"]
    return df.select(*[(tx.blank_sentinels(F.col(c)).alias(c) if c in names else F.col(c)) for c in df.columns])


# ---------------------------------------------------------------- record envelopes

def scan_records(records: DataFrame, view: Column | None = None, fields: list[str] | None = None,
                 max_records: int | None = None) -> DataFrame:
    """Unwrap exported records ``{id, fields: {...}}`` into a table keyed by ``record_id``.

    ``view`` is a predicate on the envelope (a saved view of the hosted table), ``fields`` the columns
    to keep, ``max_records`` the number of records to read, taken in id order."""
    r = records if view is None else records.where(view)
    if max_records is not None:
        r = r.orderBy("id").limit(max_records)
    cols = [F.col(f"fields.{f}").alias(f) for f in fields] if fields else [F.col("fields.*")]
    return r.select(F.col("id").alias("record_id"), *cols)


def pack_records(features: DataFrame, key: str, as_of: str, stamp: str = "p_date_last_processed_linkedin",
                 as_json: bool = False) -> DataFrame:
    """Wrap each feature row as a sparse record ``{id, fields}``, stamping every record with ``as_of``."""
    payload = F.struct(*[F.col(c) for c in features.columns if c != key], F.lit(as_of).alias(stamp))
    rec = F.struct(F.col(key).alias("id"), payload.alias("fields"))
    return features.select((F.to_json(rec) if as_json else rec).alias("record"))


def insert_records(incoming: DataFrame, schema: T.StructType, key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """Records to insert into a table of the given schema, and the rejected ones.

    An incoming ``record_id`` is ignored; a new one is derived from the row's content (so re-inserting
    the same row gives the same id). A row is rejected when a non-NULL value does not fit its column's type.
    The caller appends the created rows (``write.mode("append")``)."""
    fields = [f for f in schema.fields if f.name != key]
    have = set(incoming.columns)
    cast = [(F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in fields]
    bad = [F.col(f.name).isNotNull() & F.col(f"_c_{f.name}").isNull() for f in fields if f.name in have]
    typed = incoming.select("*", *[c.alias(f"_c_{f.name}") for c, f in zip(cast, fields)])
    rejected_flag = F.lit(False)
    for b in bad:
        rejected_flag = rejected_flag | b
    typed = typed.withColumn("_rejected", rejected_flag)
    content = F.to_json(F.struct(*[F.col(f"_c_{f.name}").alias(f.name) for f in fields]))
    created = (typed.where(~F.col("_rejected"))
               .select(F.concat(F.lit("rec"), F.substring(F.sha2(content, 256), 1, 14)).alias(key),
                       *[F.col(f"_c_{f.name}").alias(f.name) for f in fields]))
    rejected = typed.where(F.col("_rejected")).select(*incoming.columns)
    return created, rejected


def select_nested_entry(entries: Column, field: str, value: Column | str) -> Column:
    """The first record of a list of records whose ``field`` equals ``value``; NULL when none does."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.get(F.filter(entries, lambda e: e[field] == v), 0)
