"""Stored token ids against the tokenizer itself; keyed access."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlens.llm import jobs, token_files

from .rows import ODD_TEXTS, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_are_found_by_key(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BUCKET_KEYS", 10)
    texts = ODD_TEXTS + ["İstanbul ΑΣ Σ. ﬁ é \x1c x y <|endoftext|>", "don't  STOP 123 ́abc"] + [f"text {i}" for i in range(60)]
    docs = documents(spark, texts)
    keyless = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))
    folder = f"{scratch_dir}/store"
    token_files.write_store(docs.union(docs.limit(5)).union(keyless), folder, PATH)
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in enumerate(texts)}
    wanted = docs.select("doc_id").union(docs.limit(5).select("doc_id")).union(spark.createDataFrame([(10**6,)], "doc_id long"))
    found = token_files.locate(spark, folder, wanted).join(token_files.read_payload(spark, folder), ["shard", "offset"]).join(
        token_files.shard_starts(spark, folder), "shard").orderBy("doc_id", "before", "offset").collect()
    assert [row["doc_id"] for row in found] == sorted(list(range(len(texts))) + list(range(5)))
    start = sum(row["n_ids"] for row in spark.read.parquet(f"{folder}/payload").collect()) - sum(len(ids[row["doc_id"]]) for row in found)
    for row in found:  # documents without a key come first
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids[row["doc_id"]]
        assert row["before"] + row["offset"] == start
        start += len(ids[row["doc_id"]])


def test_words_are_encoded_as_in_their_texts():
    tokenizer = token_files.word_tokenizer(PATH)
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("aAbß'sStTrRe.,.,  \n\x01\x02éÉ\u0301İΣσς१2😀<|endoftext|>가\u3000\x1c", k=rng.randrange(14)))
        expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode([text])[0], tokenizer.width).tolist() == expected, repr(text)


def test_stored_documents_of_the_tables(spark, sf_dir):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for row in jobs.table(spark, sf_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(row) for row in jobs.write_tokens(spark, sf_dir).orderBy("doc_id").collect()] == expected


def test_an_empty_store(spark, scratch_dir):
    docs = documents(spark, ["x"]).limit(0)
    token_files.write_store(docs, f"{scratch_dir}/empty", PATH)
    assert token_files.read_payload(spark, f"{scratch_dir}/empty").count() == 0
    assert token_files.locate(spark, f"{scratch_dir}/empty", documents(spark, ["x"])).count() == 0


def test_hash_is_minimal_and_perfect():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 1000, 20_000):
        h1, h2 = rng.integers(-2**63, 2**63, (2, n))
        sizes, bits, slots = token_files.build_hash(h1, h2)
        assert sorted(slots) == list(range(n))
        assert (token_files.find_slots(h1, h2, sizes, bits) == slots).all()
        assert len(bits) * 8 < 4 * n + 600
