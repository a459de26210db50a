"""Search for benchmark items inside documents, with a budget of edits.

An item with room for k edits is cut into k + 1 pieces. Wherever the item stands in a text with k edits or fewer, one
piece at least is untouched, so exact hits of the pieces lead to every occurrence. Around each hit the edit distance
is computed bit-parallel (Myers): one step per character of text for all prefixes of the item at once.

Short items have no budget, as other sentences are only a few edits away. They count where they stand as whole words, and
the shortest, which may be everyday phrases, only as a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of an item for each edit allowed.
CHARS_PER_EDIT = 16
#: Items with fewer characters must stand in a text without any edit.
EXACT_BELOW = 32
#: Items with fewer characters must be the whole text.
WHOLE_BELOW = 12
#: Characters of items searched for in one pass over the documents; more items take more passes.
BLOCK_CHARS = 8_000_000


def normalized(text: Column) -> Column:
    """Words of letters and digits, one space between them. Case is dropped in the search: Spark's first call of ``lower``
    keeps an executor busy for a minute or more, as it prepares a table of all characters."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " "))


def closest(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, distance = every, 0, len(pattern)
    best, end = distance, 0
    for at, char in enumerate(text, 1):
        equal = places.get(char, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (~(horizontal | plus) & every), plus & horizontal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & every, down << 1 & every
        plus, minus = down | (~(vertical | up) & every), up & vertical
        if distance < best:
            best, end = distance, at
    return best, end


def budget_of(item: str) -> int:
    """Edits allowed in an occurrence of an item."""
    return len(item) // CHARS_PER_EDIT if len(item) >= EXACT_BELOW else 0


def splits_word(text: str, at: int) -> bool:
    """Whether a cut at a place would part a word. Scripts from U+2E80 on, such as Chinese, set no spaces between words."""
    return 0 < at < len(text) and " " not in text[at - 1:at + 1] and max(text[at - 1:at + 1]) < "\u2e80"


class Items:
    """Benchmark items prepared for the search, as pairs of key and normalized text."""

    def __init__(self, items: list[tuple[object, str]]):
        self.keys = [key for key, _ in items]
        self.items = items = [item.lower() for _, item in items]
        self.pieces = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            cuts = budget_of(item) + 1
            edges = [len(item) * i // cuts for i in range(cuts + 1)]
            for start, end in zip(edges, edges[1:]):
                found.setdefault(item[start:end], []).append((number, start))
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def search(self, text: str) -> list[dict]:
        """Every item that stands in ``text`` within its budget: key, edit distance, and where it ends."""
        text = text.lower()
        best: dict[int, tuple[int, int]] = {}
        looked: set[tuple[int, int]] = set()
        for end, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                item = self.items[number]
                budget = budget_of(item)
                begin = end + 1 - length - offset
                if len(item) < EXACT_BELOW:
                    whole = length == len(text) if length < WHOLE_BELOW else not splits_word(text, begin) and not splits_word(text, end + 1)
                    if whole and number not in best:
                        best[number] = (0, end + 1)
                    continue
                stretch = begin // (budget + 1)
                if best.get(number, (1, 0))[0] == 0 or (number, stretch) in looked:
                    continue
                looked.add((number, stretch))
                low = max(0, stretch * (budget + 1) - budget)
                distance, stop = closest(item, text[low:(stretch + 1) * (budget + 1) + len(item) + budget])
                if distance <= budget and distance < best.get(number, (budget + 1, 0))[0]:
                    best[number] = (distance, low + stop)
        return [{"item_id": self.keys[number], "distance": distance, "end": stop} for number, (distance, stop) in sorted(best.items())]


def item_blocks(items: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[list[tuple[object, str]]]:
    """Items with any letter or digit, in blocks of a bounded size."""
    rows = items.select(F.col(key).alias("key"), normalized(F.col(text)).alias("text")).where(F.length("text") > 0)
    block, size = [], 0
    for row in rows.distinct().orderBy("text", "key").toLocalIterator():
        block.append((row["key"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def matches(text: Column, items: list[tuple[object, str]], key_type: str) -> Column:
    """Items found in a text column: structs of item_id, distance and end (in the normalized text)."""

    @F.pandas_udf(f"array<struct<item_id:{key_type},distance:int,end:int>>")
    def searched(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        prepared = Items(items)
        for part in texts:
            yield part.map(prepared.search)

    return searched(normalized(text))


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``distance`` (edits) and ``end`` (character of the normalized text) for every item that a
    document holds. One row for each document and item; nothing is shuffled. Empty texts and items match nothing."""
    picked = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    key_type = items.schema[item_key].dataType.simpleString()
    found = picked.select("doc_id", F.lit(None).cast(key_type).alias("item_id"), F.lit(0).alias("distance"), F.lit(0).alias("end")).where(F.lit(False))
    for block in item_blocks(items, item_key, item_text):
        found = found.union(picked.select("doc_id", F.inline(matches(F.col("text"), block, key_type))))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay."""
    key_type = items.schema[item_key].dataType.simpleString()
    for block in item_blocks(items, item_key, item_text):
        docs = docs.where(F.size(matches(F.col(text), block, key_type)) == 0)
    return docs
