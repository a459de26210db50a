"""The corpus pipeline over a few documents that are made up for the test: what each stage takes out, and what is left."""

import os

import numpy as np
import tiktoken

import corpus_pipeline
from firmlens.llm import byte_bpe

GOOD = ["The council met on Monday to discuss the new bridge. It will cost less than the old one, said the mayor, and open in spring.",
        "Bread needs flour, water, salt and time. Let the dough rest over night, then bake it until the crust is brown and hard.",
        "Rivers carry sand and stones to the sea. Where the water slows down, they settle and build up new land over many years.",
        "Most birds of the valley leave in autumn. A few stay, as gardens offer them food, and sing on mild days in January.",
        "The museum shows letters of sailors who crossed the ocean. Some took months to arrive, and some never reached a harbour.",
        "She learned to repair clocks from her father. Each one has its own sound, she says, and tells you where it is worn."]
JUNK = "BUY BUY BUY $$$ !!! CLICK CLICK >>> 100% 100% 100% FREE FREE FREE {} !!!"
ITEM = "How many years does a river need to build up ten metres of new land at its mouth?"


def test_stages_take_out_what_they_should(spark, scratch_dir):
    texts = GOOD * 5
    texts = [f"{text} Note {i}: {GOOD[(i * 5 + 1) % 6][:40 + i]}" for i, text in enumerate(texts)] + [JUNK.format(i) for i in range(15)]
    labelled = len(texts)
    copy, leak = len(texts), len(texts) + 2
    texts += [texts[3], texts[3].upper().lower().capitalize(), f"A quiz for children. {ITEM.lower()} Answer in the next issue, with a picture of the river and the town.",
              "The server of the library has a new address. Use token: q8Zr2LmV0xTb to log in, as the old one was closed last week.", None]
    tables = {"documents": ([(i, text, "en", "src", len(text or "")) for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int"),
              "labels": ([(i, int(i < 30), 0) for i in range(labelled)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(0, ITEM)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    result = {row["doc_id"]: row for row in corpus_pipeline.run(spark, scratch_dir).collect()}
    junk = set(range(30, labelled))
    assert not junk & set(result), "low quality goes"
    assert copy not in result and 3 in result, "the first of equal documents stays"
    assert leak not in result, "documents with benchmark items go"
    assert len(set(range(30)) - set(result)) <= 1, "good documents stay"
    ranks = byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).ranks
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert np.array_equal(result[0]["ids"], coder.encode_ordinary(texts[0]))
    assert coder.decode(list(result[leak + 1]["ids"])) == texts[leak + 1].replace("q8Zr2LmV0xTb", "[SECRET]")


def test_stages_are_named_in_their_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "near-copy removal", "benchmark decontamination", "secret masking", "byte-level BPE"]
