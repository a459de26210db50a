"""Byte-level BPE as a reduction over a tree.

Encoding is a monoid: the tokens of a text follow from the tokens of its halves. Where two halves meet, a window over
their last and first tokens is encoded anew and grows until the tokens next to it are stable, and then everything
outside is final. Decoding just joins the bytes of the tokens.

The vocabulary is a file of ranks: one token per line, its bytes in base64 and its id, which is also its merge rank.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is cut before any merging; no token crosses a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of Unicode. The pattern always cuts where white space follows another character, so a text falls into
#: units of white space and what follows it, which are encoded on their own and remembered.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNITS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Bytes up to which a piece is merged directly instead of by halves. Few short stretches make up most words, so their
#: tokens are remembered.
LEAF = 6
#: Bytes from which merging uses a heap.
LONG = 100
#: Entries that a worker remembers of each kind before it starts afresh.
REMEMBERED = 500_000


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._packed = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        self._tokens = pa.array([self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)], pa.binary())
        self._cut = regex.compile(PATTERN)
        self._units: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        self._merged: dict[bytes, list[int]] = {}
        self._stable: dict[tuple[int, int], bool] = {}

    @classmethod
    @functools.lru_cache(maxsize=2)
    def from_file(cls, path: str) -> ByteBpe:
        """The coder for a file of ranks; a worker keeps it, with all it remembers, from task to task."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of a stretch by merging the neighbours of the lowest rank, the leftmost first, until none merge."""
        ids = self._merged.get(piece)
        if ids is None:
            if len(piece) > LONG:
                return self._merge_long(piece)
            if len(self._merged) >= REMEMBERED:
                self._merged.clear()
            ids = self._merged[piece] = self._merge_short(piece)
        return ids

    def _merge_short(self, piece: bytes) -> list[int]:
        starts = list(range(len(piece) + 1))
        rank = self.ranks.get
        ranks = [rank(piece[i:i + 2], 1 << 40) for i in range(len(piece) - 1)]
        while ranks and (least := min(ranks)) < 1 << 40:
            i = ranks.index(least)
            del starts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(piece[starts[i]:starts[i + 2]], 1 << 40)
            if i:
                ranks[i - 1] = rank(piece[starts[i - 1]:starts[i + 1]], 1 << 40)
        return [self.ranks[piece[a:b]] for a, b in zip(starts, starts[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap of neighbours and linked tokens, for windows that had to grow long."""
        n = len(piece)
        after, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        end = lambda i: after[i] if i < n else n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := self.ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            if not alive[i] or after[i] >= n or end(after[i]) != stop:
                continue
            gone = after[i]
            alive[gone] = False
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
                if (r := self.ranks.get(piece[i:end(after[i])])) is not None:
                    heapq.heappush(heap, (r, i, end(after[i])))
            if (j := before[i]) >= 0 and (r := self.ranks.get(piece[j:after[i]])) is not None:
                heapq.heappush(heap, (r, j, after[i]))
        return [self.ranks[piece[i:after[i]]] for i in range(n) if alive[i]]

    def stable(self, left: int, right: int) -> bool:
        """Whether two neighbours stay as they are when encoded together. A sequence in which all neighbours do is the
        encoding of its bytes."""
        found = self._stable.get((left, right))
        if found is None:
            if len(self._stable) >= REMEMBERED:
                self._stable.clear()
            found = self._stable[left, right] = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbouring stretches from the tokens of each."""
        if not left or not right or self.stable(left[-1], right[0]):
            return left + right
        i, j = 1, 1
        while True:
            window = self.merge(b"".join(map(self.bytes_of.__getitem__, left[-i:] + right[:j])))
            grow_left = i < len(left) and not self.stable(left[-i - 1], window[0])
            grow_right = j < len(right) and not self.stable(window[-1], right[j])
            if not grow_left and not grow_right:
                return left[:-i] + window + right[j:]
            i, j = min(len(left), i * 2) if grow_left else i, min(len(right), j * 2) if grow_right else j

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one match of the pattern: halves are encoded on their own and joined."""
        if len(piece) <= LEAF:
            return self.merge(piece)
        half = len(piece) // 2
        return self.join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        units = _UNITS.findall(text)
        known = self._units
        if len(known) >= REMEMBERED:
            known.clear()
        for unit in set(units).difference(known):
            known[unit] = b"".join(map(self._piece_ids, self._cut.findall(unit)))
        return b"".join(map(known.__getitem__, units))

    def _piece_ids(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) >= REMEMBERED:
                self._pieces.clear()
            data = piece.encode()
            whole = self.ranks.get(data)
            ids = self._pieces[piece] = b"".join(map(self._packed.__getitem__, self.encode_piece(data) if whole is None else [whole]))
        return ids

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for. Taking the tokens of all lists lays their bytes end to end, and
        where the lists end, the texts do."""
        tokens = self._tokens.take(ids.flatten())
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        starts = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1, tokens.offset * 4)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts[ends].astype(np.int32)), tokens.buffers()[2]])


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document. NULL and empty texts have no ids.

    Rows are encoded where they are read; nothing is shuffled. ``ranks_path`` must be readable on every executor."""
    picked = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.from_file(ranks_path)
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = [bpe.encode(value.as_py()) for value in part["text"]]
                offsets = np.zeros(len(encoded) + 1, np.int32)
                np.cumsum([len(ids) // 4 for ids in encoded], out=offsets[1:])
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return picked.mapInArrow(encode, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``bytes`` (what the ids stand for) of rows with ``doc_id`` and ``ids``."""
    picked = encoded.select("doc_id", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.from_file(ranks_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], bpe.decode(batch["ids"])], ["doc_id", "ids", "bytes"])

    return picked.mapInArrow(decode, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids array<int>, bytes binary")


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts whose texts have about ``most_bytes`` together, so that long texts do not pile up in memory."""
    size = batch[column].nbytes
    step = max(1, batch.num_rows * most_bytes // max(size, 1))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)
