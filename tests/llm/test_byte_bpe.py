"""Byte-level BPE against the library that the vocabulary was made for, and back to the texts."""

import os
import random

import pytest
import tiktoken

from firmlens.llm import byte_bpe

from .rows import ODD_TEXTS, collected, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def both():
    bpe = byte_bpe.ByteBpe.from_file(RANKS)
    return bpe, tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def ids_of(bpe, text):
    return memoryview(bpe.encode(text)).cast("I").tolist()


def test_random_texts_match_the_library(both):
    bpe, library = both
    rng = random.Random(3)
    alphabets = ["abcdeth ", "x", " \n\t'sremlvd", "éü😀漢 　\xa0\x1c\x85a", "0123456789.,-=", "theandingtionheresanunerlybleati"]
    for _ in range(1500):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.choice([1, 5, 40, 300])))
        assert ids_of(bpe, text) == library.encode_ordinary(text), repr(text)
    for alphabet in alphabets:
        text = "".join(rng.choice(alphabet.strip() or "a") for _ in range(3000))
        assert ids_of(bpe, text) == library.encode_ordinary(text), alphabet


def test_documents_match_the_library_and_decode_to_themselves(spark, both):
    texts = ODD_TEXTS + ["'s it's 'S I'LL <|endoftext|>", "a" * 40 + "'re" * 50]
    rows = collected(byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, texts), RANKS), RANKS))
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == both[1].encode_ordinary(text or "")
        assert bytes(rows[i]["bytes"]).decode() == (text or "")
    assert byte_bpe.encode_documents(documents(spark, ["x"]).limit(0), RANKS).count() == 0
