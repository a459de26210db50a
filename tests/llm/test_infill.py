"""Fill-in-the-middle: cuts compared with slices of Python strings, round trips, odd texts."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlens.llm import infill, jobs

from .rows import ODD_TEXTS, collected, documents


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=6))
def test_character_ends(texts):
    text = "".join(texts)
    ends = infill.CharacterEnds(np.frombuffer(text.encode(), np.uint8))
    expected = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert ends.offsets(np.arange(len(text) + 1)).tolist() == expected
    assert ends.up_to(np.array(expected)).tolist() == list(range(len(text) + 1))


def plainly(key, text, seed=1):
    """The same transformation with slices of strings."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted([h1 % (n + 1), h2 % (n + 1)])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rows_against_slices(spark):
    texts = ODD_TEXTS + ["a <P> b", "<S>", "<M", "< P><", "é", "😀" * 9] + [f"Zeile {i} – über\n" * (i % 7) for i in range(60)]
    docs = documents(spark, texts)
    moved = infill.rearrange(docs).withColumn("restored", infill.restored(F.col("output"), F.col("form")))
    rows = collected(moved)
    assert len(rows) == len(texts)
    for key, text in enumerate(texts):
        row = rows[key]
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == plainly(key, text)
        assert row["restored"] == (text or "")
    assert {row["form"] for row in rows.values()} == {"plain", "psm", "spm"}


def test_missing_keys_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text"), (5, "abc def"), (5, "abc def")], "doc_id long, text string")
    assert infill.rearrange(docs).count() == 3
    assert infill.rearrange(docs.where("doc_id = 5")).distinct().count() == 1
    assert infill.rearrange(docs.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_documents_are_restored(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = jobs.table(spark, tables, "documents").select("doc_id", "text").collect()
    rows = jobs.rearrange_documents(spark, tables).collect()
    assert len(rows) == len(docs)
    assert ({(row["doc_id"], row["restored_sha256"]) for row in rows}
            == {(row["doc_id"], hashlib.sha256((row["text"] or "").encode()).hexdigest()) for row in docs})
