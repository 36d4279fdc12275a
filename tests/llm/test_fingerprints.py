"""Fingerprints against texts edited here, and chunking against its promises."""

import hashlib
import random

from tests.llm.conftest import sentence
from reelspark.llm.fingerprints import chunks, containment, cuts, fingerprint_edits, written
from reelspark.llm.hashing import as_bytes


def test_an_insertion_only_changes_chunks_around_it():
    text = sentence(random.Random(1), 2000)
    edited = text[:5000] + " inserted words " + text[5000:]
    assert 0.95 < containment(chunks(text), chunks(edited)) < 1
    assert containment(chunks(text), chunks(text[4000:9000])) > 0.9 * 5000 / len(text)
    ends = cuts(as_bytes(text))
    assert ends[-1] == len(text) and max(b - a for a, b in zip([0, *ends], ends, strict=False)) <= 512


def test_every_row_is_edited_with_the_next(docs, corpus):
    rows = fingerprint_edits(docs).collect()
    assert len(rows) == len(corpus)
    single = [r for r in corpus if r[0] is not None and r[0] not in (3, 7, 50)]
    text = {r[0]: r[1] or "" for r in single}
    by_id = {r.doc_id: r for r in rows}
    for i in text:
        after = i - 1
        if after in text:
            half = len(text[i]) // 2
            edited = text[i][:len(text[i]) - half] + text[after][:half]
            assert by_id[i].n_chars == len(text[i])
            assert by_id[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert by_id[i].fingerprint == written(chunks(text[i]))
            assert by_id[i].near_next == containment(chunks(text[i]), chunks(text[after]))


def test_last_document_is_edited_with_the_first(spark, no_docs):
    rows = fingerprint_edits(spark.createDataFrame([(5, "abcd"), (9, "wxyz"), (1, "1234")], "doc_id long, text string"))
    found = {r.doc_id: r.edited_sha256 for r in rows.collect()}
    assert found == {i: hashlib.sha256(t).hexdigest() for i, t in ((9, b"wxab"), (5, b"ab12"), (1, b"12wx"))}
    alone = fingerprint_edits(spark.createDataFrame([(5, "abcd")], "doc_id long, text string")).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert fingerprint_edits(no_docs).count() == 0
