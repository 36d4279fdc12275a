"""Licence scans against a plain search through the words of each text."""

import re

from reelspark.llm.licenses import PHRASES, scan_licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Notices made up for the test.
TEXTS = ["Released under the MIT License.", "mit-license MIT LICENSE mit", "MIT  license\nApache.License, general PUBLIC license",
         "License mit license", "Licensed under the Apache License, Version 2.0 and more",
         "Licensed, under the well known Apache License, Version 2.0", "licensed under cc by-nc 4.0", "the mitlicense",
         "éMIT License", "permission is hereby granted, free of charge, to everyone", "", None, "MIT", "of the and a license"]


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_and_notices(spark, docs, corpus, no_docs):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(2, TEXTS[2]), (None, TEXTS[0])]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        n, hits = places(TEXTS[r.doc_id or 0])
        assert (r.n_words, r.n_base) == (n, len(hits)), r
        assert (r.first_word, r.last_word) == ((hits[0][0], hits[-1][0]) if hits else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in found}
    assert "apache-2.0" in labels[4] and "apache-2.0" in labels[5] and labels[6] == "cc-by-nc-4.0"
    assert labels[9] == labels[13] == labels[7] == ""
    others = scan_licenses(docs).collect()
    assert len(others) == len(corpus) and all(r.n_base == 0 for r in others)
    assert scan_licenses(no_docs).count() == 0


def test_versions_are_told_apart(spark):
    # Notices made up for the test, with the labels they name besides those of the phrases.
    texts = {
        "Licensed under the GNU General Public License version 2": "gpl-2.0",
        "Licensed under the GNU General Public License, version 3.": "gpl-3.0",
        "Licensed under the GNU General Public License v3": "gpl-3.0",
        "Licensed under the GNU General Public License": "",
        "Licensed under the GNU General Public License version 7": "",
        "Licensed under the GNU Lesser General Public License version 3": "lgpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 2 of the License, or (at your option) any later version": "gpl-2.0",
        "subject to the terms, licensed under the Mozilla Public License, v. 2.0": "mpl-2.0",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa-4.0",
        "licensed under a Creative Commons Attribution 3.0 Unported License": "cc-by-3.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) - set(r.base_labels.split(",")) for r in scan_licenses(docs).collect()}
    assert found == {i: {label} - {""} for i, label in enumerate(texts.values())}
    own = scan_licenses(docs, notices={"the [mozilla public] license": "own"}).collect()
    assert [r.doc_id for r in own if "own" in r.labels] == [7]
