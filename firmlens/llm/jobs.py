"""Jobs over the tables of a corpus: each applies one operator, with production parameters, to a whole table and
returns one row per record, texts and files reduced to counts and digests."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm import (byte_bpe, decontaminate, infill, lexical, licenses, quality, repeats, secrets, sharding, simhash, token_files,
                          top_k, toxicity)
from firmlens.session import checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run in the cluster's shared checkpoint folder."""
    shared = checkpoint_dir(spark)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document: counts of the known forms, all spans as text."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(secrets.spans_text(F.col("secret_spans"), *secrets.KNOWN_FORMS), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secret_spans")).alias("spans"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 40 shards of nearly equal bytes, with their places and the versions of the slot map stored."""
    placed = sharding.shard(table(spark, tables_dir, "documents"), 40, map_folder=new_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "next_shard")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices and phrases in every document."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def tokenize_bytes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of every document and back: number and digest of the ids, digest of the decoded bytes."""
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document it is linked to, directly or through others."""
    grouped = simhash.near_copies(table(spark, tables_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    ranking = quality.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.score(F.col("text"), ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with up to one edit for every 16 characters."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, over components in 1/256."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", top_k.quantized(F.col("embedding")).alias("embedding"))
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0)


def write_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents written to a store; what its files hold for each document, found by its key."""
    docs, folder = table(spark, tables_dir, "documents"), new_folder(spark, "tokens")
    token_files.write_store(docs, folder, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    stored = token_files.read_payload(spark, folder).select(
        "shard", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    placed = token_files.locate(spark, folder, docs.select("doc_id")).join(stored, ["shard", "offset"])
    return placed.join(token_files.shard_starts(spark, folder), "shard").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 200 bytes and more that stand more than once in the documents, removed: sizes, and a digest of the rest."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), new_folder(spark, "repeats"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their middle moved to the end: form, sizes, and digests of the output and of the text rebuilt from it."""
    moved = infill.rearrange(table(spark, tables_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by the words they share."""
    return lexical.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document with the nearest labelled ones, learned from the labels outside the held-out quarter."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    examples = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.score(F.col("text"), examples).alias("judged"))
    return scored.select("doc_id", "held_out", "judged.score", (F.col("judged.score") >= toxicity.CUT).cast("int").alias("predicted"), "judged.evidence")
