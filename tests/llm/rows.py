"""Small documents that the tests of this folder build. All texts, credentials and notices are made up for the tests."""

from __future__ import annotations

ODD_TEXTS = [None, "", " ", "\n\n", "a", "word", "Ünïcode 𝒳𝒴 text 😀 here", "x" * 5000, "ab " * 3000, "same text twice", "same text twice",
             "tab\tand\r\nline ends  and   runs of  spaces ", " odd spaces　", "12345 67.89 'quoted' it's we'll"]


def documents(spark, texts, **extra):
    """Documents numbered from 0, with columns whose names clash with what operators make."""
    rows = [(i, text, "en", f"src{i % 3}", len(text or ""), 1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score int, labels string")


def collected(df, key="doc_id"):
    return {row[key]: row.asDict() for row in df.collect()}
