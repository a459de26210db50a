"""License notices against a comparison of every three lines in a row with every template. The notices are made up or standard ones."""

import re

from firmlens.llm import licenses

from .rows import ODD_TEXTS, collected, documents

TEXTS = [
    "Released under the MIT License.", "some words\nLicensed under the Apache License, Version 2.0.\nmore words mit license MIT-LICENSE",
    "mit mit license license the mit", "General public\nlicense; GNU General  Public License", "Licensed under CC BY-NC 4.0.",
    "Licensed under CC BY", "version 2 0 apache licensed the under license ünder", "the under license of the work",
    "license\nmit\nreleased under the",
]


def expected(text, threshold=0.8):
    lines = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), line)) for line in (text or "").split("\n")]
    words = [word for line in lines for word in line]
    places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    shares = []
    for label, notice in licenses.TEMPLATES:
        wanted = licenses.words_of(notice)
        for line in (sum(lines[i:i + 3], []) for i in range(len(lines))):
            if re.search(licenses.SIGNS[label], " ".join(line)):
                held = max(len(set(wanted) & set(line[i:i + len(wanted) * 3 // 2])) for i in range(len(line)))
                shares.append((held / len(set(wanted)), label))
    matched = [pair for pair in shares if pair[0] >= threshold]
    return {"n_words": len(words), "n_base": len(places), "first_word": min((i for i, _ in places), default=None),
            "last_word": max((i for i, _ in places), default=None), "base_labels": ",".join(sorted({label for _, label in places})),
            "labels": ",".join(sorted({label for _, label in places + matched})), "score": max((share for share, _ in matched), default=0.0)}


def test_notices_match_a_full_comparison(spark):
    texts = TEXTS + ODD_TEXTS + [notice for _, notice in licenses.TEMPLATES] + ["the of under " * 200 + TEXTS[0]]
    rows = collected(licenses.scan_licenses(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert {k: v for k, v in rows[i].items() if k != "doc_id"} == expected(text), text


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, ["x"]).limit(0)).count() == 0


def test_notices_are_found_in_their_published_line_breaks(spark):
    texts = {
        """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""": "bsd",
        """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""": "bsd",
        """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction""": "mit",
    }
    rows = collected(licenses.scan_licenses(documents(spark, ["Copyright\n\n" + text + "\n\nmore" for text in texts])))
    assert [rows[i]["labels"] for i in range(len(texts))] == list(texts.values())


def test_licenses_with_nearly_the_same_notice_are_told_apart(spark):
    long = "This work is licensed under a Creative Commons {} 4.0 International License."
    labels = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by-sa", "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "Licensed under CC BY-ND 4.0": "cc-by-nd", "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
        long.format("Attribution"): "cc-by", long.format("Attribution-ShareAlike"): "cc-by-sa", long.format("Attribution-NonCommercial"): "cc-by-nc",
        long.format("Attribution-NonCommercial-ShareAlike"): "cc-by-nc-sa", "Released under the BSD License": "bsd",
        "Released under the MIT License": "mit", "Released under the Apache License": "apache", "Released under the license of the work": "",
        "Wir kommen mit.\nLicensed under the Apache License, Version 2.0.\nMit": "apache",
        "Licensed under CC BY 4.0\nLicensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
    }
    rows = collected(licenses.scan_licenses(documents(spark, list(labels))))
    assert {text: rows[i]["labels"] for i, text in enumerate(labels)} == labels


def test_prose_with_the_words_of_a_notice_is_no_notice(spark):
    texts = ["The film was released in May under the old title. He had left the MIT by then and lost his driving license.",
             "The plan was released under pressure, and the BSD group lost its license.",
             "Under the terms of the deal, the work of this program is to be released; the public can modify the license of the general.",
             "She studied at the MIT.\nThe record was released under the name of a friend.\nThe license was sold.",
             "It is subject to the terms of this form that the public source of the code has a license from Mozilla."]
    rows = collected(licenses.scan_licenses(documents(spark, texts)))
    assert [(rows[i]["labels"], rows[i]["score"]) for i in range(len(texts))] == [("", 0.0)] * len(texts)
