"""Source mixes against targets worked out here."""

from collections import defaultdict

import pytest

from reelspark.llm.mixing import mix_sources, mixed_documents, targets


def test_targets():
    assert targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert targets([10, 1000], [3, 1], 1.5, 2) == pytest.approx([20, 1495])
    assert targets([0, 10], [3, 1], 1.5, 2) == pytest.approx([0, 15])
    assert targets([], [], 1.5, 2) == []


def test_sources_come_near_their_targets(docs, corpus):
    rows = mix_sources(docs).collect()
    assert len(rows) == len(corpus)
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(3)).collect(), key=str)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.target] += r.taken
    assert len(taken) == 4
    for target, words in taken.items():
        assert words == pytest.approx(target, rel=0.02, abs=5)
    total = sum(r.size for r in rows)
    assert sum(taken.values()) == pytest.approx(1.5 * total, rel=0.01)


def test_small_sources_keep_their_share_beside_large_ones(spark):
    """A few slots for the whole corpus stand for a corpus of billions of words."""
    sizes = {"a": 40_000, "b": 30, "c": 700, "d": 3_000, "e": 9}
    rows = [(100 * k + i, "word " * (size // 3), source) for k, (source, size) in enumerate(sizes.items()) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = defaultdict(int), {}
    for r in mix_sources(docs, slots=20).collect():
        source = "abcde"[r.doc_id // 100]
        taken[source] += r.taken
        target[source] = r.target
    assert taken == pytest.approx(target, rel=0.02, abs=3)
    assert {r.source for r in mixed_documents(docs).collect()} == set(sizes)


def test_documents_of_the_mix(docs, no_docs):
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    sizes = sum(len((r.text or "").split()) for r in docs.collect())
    assert sum(len(r.text.split()) for r in mixed.collect()) == pytest.approx(1.5 * sizes, rel=0.5)
    assert mix_sources(no_docs).count() == mixed_documents(no_docs).count() == 0
