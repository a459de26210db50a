"""Benchmark items in documents against a plain edit-distance table."""

import random

from firmlens.llm import decontaminate

from .rows import ODD_TEXTS, documents


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_a_table():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = ("".join(rng.choice("abc ") for _ in range(rng.randrange(1, n))) for n in (90, 130))
        assert decontaminate.closest(pattern, text)[0] == plain_distance(pattern, text)


def test_every_item_within_its_budget_is_found(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    items = [" ".join(rng.choices(words, k=rng.randrange(8, 40))) for _ in range(25)] + ["too short", None, ""]
    texts = []
    for i in range(120):
        body = list(items[i % 25])
        for _ in range(rng.randrange(0, len(body) // 10)):
            at = rng.randrange(len(body))
            body[at:at + rng.randrange(2)] = rng.choice(["x", "", " y"])
        texts.append(" ".join(rng.choices(words, k=20)) + "\n" + "".join(body).title() + "! " + " ".join(rng.choices(words, k=20)))
    texts += ODD_TEXTS
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = {(row["doc_id"], row["item_id"]): row["distance"] for row in decontaminate.find_leaks(docs, table).collect()}
    plain = {row["doc_id"]: row["text"].lower() for row in docs.select("doc_id", decontaminate.normalized(docs.text).alias("text")).collect()}
    expected = {(d, i): n for d in range(120) for i in {d % 25, (d + 1) % 25}
                if (n := plain_distance(items[i], plain[d])) <= len(items[i]) // decontaminate.CHARS_PER_EDIT}
    assert found == expected and 20 < len(found) < 120
    kept = decontaminate.drop_leaks(docs, table)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == set(range(len(texts))) - {d for d, _ in found}
    assert decontaminate.find_leaks(docs, table.limit(0)).count() == 0 == decontaminate.find_leaks(docs.limit(0), table).count()


def test_short_items_stand_as_whole_words(spark):
    items = ["What is the capital of France?", "水的沸点是多少摄氏度和多少华氏度？", "Is it red, or blue", "Paris?", "Jaguar", "the sum of two and three"]
    texts = ["Quiz: what is the CAPITAL of France? Paris.", "问：水的沸点是多少摄氏度和多少华氏度？答：一百。", "This it red, or blueish", "Paris", "A jaguar ran", "the sum of two, and three!",
             "what is the capital of Francesca", "What was the capital of France"]
    found = decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 1), (3, 3), (5, 5)}
