"""Counts and digests of the corpus jobs against plain Python over a small set of tables."""

import hashlib
import os
import zlib

import pytest
import tiktoken

from firmlens.llm import byte_bpe, jobs

from .rows import collected
from .test_repeats import plain_removal
from .test_simhash import plain_fingerprint, plain_groups


@pytest.fixture(scope="module")
def tables(sf_dir):
    return os.path.join(os.path.dirname(sf_dir), "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {row["doc_id"]: row["text"] or "" for row in jobs.table(spark, tables, "documents").collect()}


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_byte_tokens(spark, tables, texts):
    ranks = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).ranks
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = collected(jobs.tokenize_bytes(spark, tables))
    for key, text in texts.items():
        ids = coder.encode_ordinary(text)
        assert (rows[key]["n_tokens"], rows[key]["ids_sha256"], rows[key]["decoded_sha256"]) == (len(ids), digest(" ".join(map(str, ids))), digest(text))
    assert len(rows) == len(texts)


def test_repeats(spark, tables, texts):
    rows = collected(jobs.remove_repeats(spark, tables))
    for key, (kept, runs) in zip(texts, plain_removal(texts.values(), 200)):
        assert (rows[key]["n_bytes"], rows[key]["n_removed"], rows[key]["n_spans"], rows[key]["kept_sha256"]) == (
            len(texts[key].encode()), sum(b - a for a, b in runs), len(runs), digest(kept))


def test_near_copies(spark, tables, texts):
    rows = collected(jobs.group_near_copies(spark, tables))
    prints = {key: plain_fingerprint(text) for key, text in texts.items()}
    assert {key: int(row["fingerprint"], 16) for key, row in rows.items()} == prints
    keys = sorted(texts)
    groups = plain_groups([prints[key] for key in keys])
    assert [rows[key]["component_id"] for key in keys] == [keys[first] for first in groups]


def test_shards(spark, tables, texts):
    rows = collected(jobs.shard_documents(spark, tables))
    sizes = [0] * 40
    for key, text in texts.items():
        row = rows[key]
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        sizes[row["shard"]] += row["size"]
    for shard in range(40):
        assert sorted(row["slot"] for row in rows.values() if row["shard"] == shard) == list(range(sum(row["shard"] == shard for row in rows.values())))
    assert max(sizes) <= max(max(row["size"] for row in rows.values()), 1.5 * sum(sizes) / 40)
