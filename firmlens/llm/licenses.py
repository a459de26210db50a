"""Scan of texts for license notices by an exact set-similarity join with notice templates.

A block of a text (a line and the two after it, by default, as notices are often wrapped) matches a template if it holds
at least a given share of the template's distinct words, in a stretch not much longer than the template: prose may well
use all of them far apart. Words are ordered by how rare they are in the whole corpus. A block that reaches the threshold must
hold one of the template's few rarest words (prefix filter), as many template words as needed at all (length filter),
and enough words after the first one they share (positional filter); just the blocks that pass are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by label, as their publishers suggest to write them or as they are usually shortened.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Released under the BSD License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)

_CC, _NC, _SA, _ND = r"\b(cc by|attribution)", "(nc|non ?commercial)", "(sa|share ?alike)", "(nd|no ?deriv[a-z]*)"

#: What tells a license from others with nearly the same notice, by label: a pattern of lower-case words with one space
#: between them. A block without it does not match the label's templates, however many other words it shares with them.
SIGNS = {
    "apache": r"\b(apache|except in compliance with the license)\b",
    "bsd": r"\b(under (the )?bsd|bsd licen[sc]e|redistribution and use)\b",
    "cc-by": rf"{_CC}\b(?! ({_NC}|{_SA}|{_ND})\b)",
    "cc-by-nc": rf"{_CC} {_NC}\b(?! ({_SA}|{_ND})\b)",
    "cc-by-nc-nd": rf"{_CC} {_NC} {_ND}\b",
    "cc-by-nc-sa": rf"{_CC} {_NC} {_SA}\b",
    "cc-by-nd": rf"{_CC} {_ND}\b",
    "cc-by-sa": rf"{_CC} {_SA}\b",
    "gpl": r"\bgeneral public license\b",
    "mit": r"\b(under (the )?mit|mit licen[sc]e|associated documentation files)\b",
    "mpl": r"\bmozilla public license\b",
}

#: Phrases that name a license wherever they stand.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Words of a stretch for each word of the template that it is compared with.
STRETCH = 1.5

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> list[str]:
    """Words of a template, split like those of the texts."""
    lowered = "".join(c.lower() if c in _UPPER else c for c in text)
    return "".join(c if c in _LOWER or c.isdigit() or ord(c) > 127 else " " for c in lowered).split()


def spaced_words(text: Column) -> Column:
    """The words of a text, each with a space on either side, so that words and phrases can be found as substrings and
    neighbours do not share a space. A text without words gives an empty string."""
    joined = F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), SEPARATORS, " "))
    return F.when(joined == "", F.lit("")).otherwise(F.concat(F.lit(" "), F.replace(joined, F.lit(" "), F.lit("  ")), F.lit(" ")))


def word_count(spaced: Column) -> Column:
    """How many words a result of ``spaced_words``, or a part of it that cuts no word, has."""
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def phrase_places(spaced: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often the words of ``phrase`` stand one after the other, and the first and last word where they start."""
    words = phrase.split()
    needle = " " + "  ".join(words) + " "
    count = ((F.length(spaced) - F.length(F.replace(spaced, F.lit(needle), F.lit("")))) / len(needle)).cast("long")
    first = F.when(count > 0, word_count(F.substring_index(spaced, needle, 1)))
    last = F.when(count > 0, word_count(spaced) - word_count(F.substring_index(spaced, needle, -1)) - len(words))
    return count, first, last


def word_order(docs: DataFrame, vocabulary: list[str], text: str = "text") -> list[str]:
    """``vocabulary`` from the rarest to the commonest word, by the number of texts that hold it.

    Texts are cut to the vocabulary before anything is counted, so the shuffle and the result are as small as that."""
    held = F.array_intersect(F.split(F.regexp_replace(F.translate(F.col(text), _UPPER, _LOWER), SEPARATORS, " "), " "),
                             F.lit(vocabulary))
    counted = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    number = {row["word"]: row["count"] for row in counted}
    return sorted(vocabulary, key=lambda word: (number.get(word, 0), word))


def matching_templates(block: Column, templates: list[list[int]], least_shared: list[int], signs: list[str], widths: list[int],
                       ranks: Column, order: Column) -> Column:
    """Shares of the templates that a block holds, for those that reach their threshold and whose sign (a pattern) stands in
    the block, as structs of template and share. Words are numbers that grow with their frequency; ``templates`` are sorted
    lists of them. What counts is the best stretch of as many words as ``widths`` has for the template."""
    prefix_of: dict[int, list[int]] = {}
    for number, (words, least) in enumerate(zip(templates, least_shared, strict=True)):
        for word in words[: len(words) - least + 1]:
            prefix_of.setdefault(word, []).append(number)
    prefix_words = F.lit(sorted(prefix_of))
    by_word = F.create_map(*[x for word, numbers in sorted(prefix_of.items()) for x in (F.lit(word), F.lit(numbers))])
    all_words, all_least = F.array(*[F.lit(words) for words in templates]), F.lit(least_shared)

    held = F.array_sort(F.transform(F.array_intersect(F.split(block, " +"), order), lambda word: F.element_at(ranks, word)))
    entries = F.array_distinct(F.flatten(F.transform(F.array_intersect(held, prefix_words), lambda word: F.element_at(by_word, word))))

    def compared(held: Column) -> Column:
        def possible(number: Column) -> Column:
            words, least = F.element_at(all_words, number + 1), F.element_at(all_least, number + 1)
            first = F.element_at(F.array_intersect(words, held), 1)
            after = F.least(F.size(words) - F.array_position(words, first), F.size(held) - F.array_position(held, first))
            return (F.size(held) >= least) & (after + 1 >= least)

        shared = lambda number: F.size(F.array_intersect(F.element_at(all_words, number + 1), held))
        full = F.transform(F.filter(entries, possible), lambda number: F.struct(
            number.alias("template"), shared(number).alias("shared")))
        signed = lambda number: F.rlike(F.replace(block, F.lit("  "), F.lit(" ")), F.element_at(F.lit(signs), number + 1))
        reached = F.filter(full, lambda pair: (pair["shared"] >= F.element_at(all_least, pair["template"] + 1)) & signed(pair["template"]))

        def nearest(pair: Column) -> Column:
            words, width = F.element_at(all_words, pair["template"] + 1), F.element_at(F.lit(widths), pair["template"] + 1)
            in_row = F.transform(F.split(F.trim(block), " +"), lambda word: F.element_at(ranks, word))
            best = lambda row: F.array_max(F.transform(row, lambda _, i: F.size(F.array_intersect(words, F.slice(row, i + 1, width)))))
            return F.struct(pair["template"].alias("template"), F.element_at(F.transform(F.array(in_row), best), 1).alias("shared"))

        together = F.filter(F.transform(reached, nearest), lambda pair: pair["shared"] >= F.element_at(all_least, pair["template"] + 1))
        return F.transform(together, lambda pair: F.struct(
            pair["template"].alias("template"), (pair["shared"] / F.size(F.element_at(all_words, pair["template"] + 1))).alias("share")))

    return compared(held)


def scan_licenses(docs: DataFrame, threshold: float = 0.8, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  phrases: tuple[tuple[str, str], ...] = PHRASES, blocks: str = "\n", joined: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices of every text: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word``
    and ``last_word`` (their first and last start, NULL without any), ``base_labels`` (of the phrases), ``labels`` (of
    phrases and templates; both sorted, joined by commas) and ``score`` (the largest share of a template's words that stand
    together, 0 where none reaches ``threshold``).

    Two scans: one counts the template words over the whole corpus, the other finds the notices inside each row.
    No text is shuffled. ``blocks`` is the pattern between lines, of which ``joined`` in a row are compared together.
    Templates are few and fixed, so they travel in the plan. Empty and NULL texts give zeros and empty labels."""
    docs = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    word_sets = [sorted(set(words_of(notice))) for _, notice in templates]
    order = word_order(docs, sorted({word for words in word_sets for word in words}))
    rank = {word: i for i, word in enumerate(order)}
    numbered = [sorted(rank[word] for word in words) for words in word_sets]
    least = [-int(-len(words) * threshold // 1) for words in word_sets]
    signs = [SIGNS.get(label, "") for label, _ in templates]
    widths = [int(len(words_of(notice)) * STRETCH) for _, notice in templates]
    ranks = F.create_map(*[x for word, i in rank.items() for x in (F.lit(word), F.lit(i))])
    rare = sorted({order[i] for words, n in zip(numbered, least, strict=True) for i in words[: len(words) - n + 1]})

    spaced = docs.select("doc_id", F.transform(F.split("text", blocks), spaced_words).alias("blocks"))
    candidate = lambda block: F.arrays_overlap(F.split(block, " +"), F.lit(rare))
    rows = spaced.select("doc_id", "blocks", F.array_join("blocks", "").alias("spaced"),
                         F.array_compact(F.transform("blocks", lambda block, i: F.when(candidate(block), i + 1))).alias("candidates"))
    starts = F.array_distinct(F.flatten(F.transform("candidates", lambda i: F.sequence(F.greatest(i - joined + 1, F.lit(1)), i))))
    rows = rows.select("doc_id", "spaced", F.transform(starts, lambda i: F.array_join(F.slice("blocks", i, F.lit(joined)), "")).alias("blocks"))
    rows = rows.select("doc_id", "spaced", F.flatten(F.transform("blocks", lambda block: matching_templates(
        block, numbered, least, signs, widths, ranks, F.lit(order)))).alias("found"))

    places = {label: phrase_places(F.col("spaced"), phrase) for label, phrase in phrases}
    count = sum((n for n, _, _ in places.values()), F.lit(0).cast("long"))
    base = F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for label, (n, _, _) in places.items()]))
    label_of = F.lit([label for label, _ in templates])
    by_template = F.transform("found", lambda match: F.element_at(label_of, match["template"] + 1))
    return rows.select(
        "doc_id", word_count(F.col("spaced")).alias("n_words"), count.alias("n_base"),
        F.least(*[first for _, first, _ in places.values()]).alias("first_word"),
        F.greatest(*[last for _, _, last in places.values()]).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, by_template))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda match: match["share"])), F.lit(0.0)).alias("score"))
