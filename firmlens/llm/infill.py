"""Fill-in-the-middle: documents cut in three, the middle moved to the end, so that a model learns to fill gaps.

Cuts lie between characters, but texts are UTF-8 bytes. A batch of texts is read as 64-bit words: for all eight bytes of a
word at once, arithmetic marks those that end a character, and a bit count gives how many there are. Running sums of these
counts lead to the word that holds the n-th end of a character, and byte-wise sums inside the word to its byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before prefix, suffix and middle. Texts that hold one of these stay plain, so outputs can be taken apart.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LOW, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class CharacterEnds:
    """Where characters end in a run of UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        """``data``: valid UTF-8 as unsigned bytes, of any number of texts end to end."""
        padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)  # with a word to spare, so that the last one has a next one
        padded[:len(data)] = data
        words = padded.view("<u8")
        inside = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & _LOW  # bytes 10xxxxxx go on with a character
        following = (inside[:-1] >> np.uint64(8)) | (inside[1:] << np.uint64(56))
        self._marks = ~following & _LOW  # a byte ends a character if the next one does not go on with it
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)])

    def up_to(self, offsets: np.ndarray) -> np.ndarray:
        """How many characters end before each byte offset."""
        word, byte = offsets // 8, (offsets % 8).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._marks[word] & below)

    def offsets(self, numbers: np.ndarray) -> np.ndarray:
        """The byte offset behind the n-th end of a character, for each n; 0 for 0."""
        word = np.searchsorted(self._before, numbers) - 1
        found = np.maximum(word, 0)
        rank = (numbers - self._before[found]).astype(np.uint64)
        sums = self._marks[found] * _LOW  # byte i: ends in bytes 0 to i
        fewer = (((rank - np.uint64(1)) * _LOW | _HIGH) - sums) & _HIGH  # the bytes whose sum is below the rank
        return np.where(numbers > 0, found * 8 + np.bitwise_count(fewer).astype(np.int64) + 1, 0)


def _draws(key: object, seed: int) -> list[int]:
    """Four numbers that depend on seed and key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``rearranged`` percent of the texts are cut at two random places. Form ``psm`` puts prefix, suffix and middle in this
    order; ``suffix_first`` percent of them take form ``spm``, which starts with the suffix. The rest is ``plain``: the text
    as it is, without numbers of characters. So are empty and NULL texts (both give an empty output) and those that hold a
    marker. Cuts and forms depend on seed and key only, so repeated keys are treated alike, also a NULL one."""
    picked = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    prefix, suffix, middle = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch["text"].to_pylist(), batch["doc_id"].to_pylist()
            ends = CharacterEnds(np.frombuffer(b"".join(texts), np.uint8))
            edges = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
            before = ends.up_to(edges)
            n = np.diff(before)
            draws = np.array([_draws(k, seed) for k in keys], np.int64).reshape(-1, 4)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            places = ends.offsets(before[:-1, None] + cuts) - edges[:-1, None]
            rows = []
            for data, length, (first, last), (a, b), draw in zip(texts, n.tolist(), cuts.tolist(), places.tolist(), draws.tolist()):
                if not data or draw[2] % 100 >= rearranged or prefix in data or suffix in data or middle in data:
                    rows.append((length, "plain", None, None, data))
                elif draw[3] % 100 < suffix_first:
                    rows.append((length, "spm", first, last - first, b"".join([suffix, data[b:], prefix, data[:a], middle, data[a:b]])))
                else:
                    rows.append((length, "psm", first, last - first, b"".join([prefix, data[:a], suffix, data[b:], middle, data[a:b]])))
            columns = list(zip(*rows)) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, types)]],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    key_type = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(moved, f"doc_id {key_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.element_at(parts, i)
    return F.when(form == "psm", F.concat(part(2), part(4), part(3))).when(form == "spm", F.concat(part(3), part(4), part(2))).otherwise(output)
