"""Repeated strings against a count of every window."""

import random
from collections import Counter

import pytest

from tests.llm.conftest import sentence
from reelspark.llm.substring_dedup import LENGTH, remove_repeated_strings, repeated_starts


def expected(texts):
    """Bytes left, bytes cut and runs cut of each text."""
    data = [(text or "").encode() for text in texts]
    count = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if count[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone)), kept))
    return out


def rows_of(df, **limits):
    return sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                  for r in remove_repeated_strings(df, **limits).collect())


@pytest.mark.parametrize("crowded", [6 << 20, 2000])
def test_equals_counting_all_windows(docs, corpus, crowded):
    wanted = sorted((str(r[0]), *cut) for r, cut in zip(corpus, expected([r[1] for r in corpus]), strict=True))
    assert sum(r[2] for r in wanted) > 20_000
    assert rows_of(docs, crowded=crowded) == wanted


def test_repeats_of_all_lengths_around_the_limit(spark, no_docs):
    rng = random.Random(6)
    source = sentence(rng, 3000)
    texts = []
    for length in (150, 198, 199, 200, 201, 260, 500, 1500):
        start = rng.randrange(5000)
        texts += [f"{sentence(rng, 9)}#{source[start:start + length]}#{sentence(rng, 60)}" for _ in range(3)]
    texts.append(source)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows_of(df) == sorted((str(i), *cut) for i, cut in enumerate(expected(texts)))
    assert remove_repeated_strings(no_docs).count() == 0


def test_interval_expansion():
    rng = random.Random(1)
    for length in [1, 2, 4, 5, 7, 11] * 20:
        texts = [bytes(rng.choices(b"ab\0c", k=rng.randint(0, 40))) for _ in range(rng.randint(1, 5))]
        count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
        want = [i + length <= len(t) and count[t[i:i + length]] > 1 for t in texts for i in range(len(t) + 1)]
        assert repeated_starts(texts, length).tolist() == want
