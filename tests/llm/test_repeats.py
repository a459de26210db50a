"""Removal of repeated passages against a comparison of all windows."""

import random
from collections import Counter

import pytest

from firmlens.llm import repeats

from .rows import ODD_TEXTS, collected, documents


def plain_removal(texts, length):
    """Runs to remove from each text, every window looked up among all."""
    bodies = [(text or "").encode() for text in texts]
    windows = Counter(body[i:i + length] for body in bodies for i in range(len(body) - length + 1))
    for body in bodies:
        covered = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if windows[body[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        edges = [i for i in range(len(body) + 1) if (i and covered[i - 1]) != (i < len(body) and covered[i])]
        yield bytes(b for b, gone in zip(body, covered) if not gone), list(zip(edges[::2], edges[1::2]))


def shared_passages(rng, number):
    """Made-up texts that share passages of all lengths, some of them cut off or continued differently."""
    letters = lambda size: "".join(rng.choices("abcd é", k=size))
    passages = [letters(rng.randrange(10, 700)) for _ in range(12)]
    for _ in range(number):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage)) if rng.random() < 0.6 else 0
            parts += [passage[start:start + rng.randrange(1, 600)], letters(rng.randrange(0, 60))]
        yield "".join(parts)


@pytest.mark.parametrize("symbols", [1, 2, 4, 30])
def test_suffix_order_matches_sorting(symbols):
    rng = random.Random(symbols)
    for size in [0, 1, 2, 3, *(rng.randrange(4, 60) for _ in range(400))]:
        text = [rng.randrange(symbols) for _ in range(size)]
        assert repeats.suffix_order(text) == sorted(range(size), key=lambda i: text[i:])


@pytest.mark.parametrize("length, largest_group", [(200, 500), (20, 500), (200, 3), (33, 2)])
def test_removal_matches_all_windows(spark, scratch_dir, monkeypatch, length, largest_group):
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest_group)
    texts = [*shared_passages(random.Random(length), 80), *ODD_TEXTS, "x" * 200, "y" * 200, "z" * 201]
    docs = documents(spark, texts).selectExpr("*", "1 AS kept", "2 AS row", "3 AS starts")
    rows = collected(repeats.remove_repeats(docs, f"{scratch_dir}/out", length))
    for i, (kept, runs) in enumerate(plain_removal(texts, length)):
        assert (bytes(rows[i]["kept"]), [tuple(run) for run in rows[i]["removed"]]) == (kept, runs), i
    assert rows[0]["row"] == 2 and rows[0]["starts"] == 3 and rows[0]["text"] == texts[0]


def test_blocks_of_a_long_text_meet(monkeypatch):
    text = random.Random(1).randbytes(5000)
    whole = [x for part in repeats.anchors(text, 200) for x in zip(*(a.tolist() for a in part))]
    monkeypatch.setattr(repeats, "BLOCK_BITS", 9)
    serves = {start: at for part in repeats.anchors(text, 200) for at, first, last in zip(*(a.tolist() for a in part)) for start in range(first, last + 1)}
    assert serves == {start: at for at, first, last in whole for start in range(first, last + 1)}


def test_an_empty_table(spark, scratch_dir):
    assert repeats.remove_repeats(documents(spark, ["a"]).limit(0), f"{scratch_dir}/out").count() == 0
    with pytest.raises(ValueError):
        repeats.remove_repeats(documents(spark, ["a"]), f"{scratch_dir}/short", 8)
