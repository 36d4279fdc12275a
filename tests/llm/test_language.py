"""Held-out accuracy on invented languages, and the fixed answers for odd texts."""

import random

import pytest
from pyspark.sql import functions as F

from reelspark.llm.language import fit, identify_languages, keep_identified, train

TONGUES = {"aa": ["ka", "lo", "mi", "ran"], "bb": ["sch", "un", "ger", "ei"], "cc": ["ção", "ar", "os", "mi"]}


def say(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(TONGUES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def spoken(spark):
    rng = random.Random(3)
    rows = [(i, say(rng, lang, rng.randint(3, 80)), lang) for i, lang in enumerate(rng.choices(list(TONGUES), k=900))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_held_out_accuracy(spoken):
    rows = identify_languages(spoken).join(spoken, "doc_id").where("held_out").collect()
    assert 120 < len(rows) < 240
    assert sum(r.lang_pred == r.lang for r in rows) > 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert keep_identified(spoken).count() > 0.99 * spoken.count()


def test_other_languages_are_rejected(spoken):
    """Invented languages with syllables of their own, or with the letters of those learned."""
    model = fit(spoken)
    rng = random.Random(5)
    known = [model.predict(say(rng, lang, rng.randint(5, 60))) for lang in TONGUES for _ in range(200)]
    assert sum(not rejected for *_, rejected in known) >= 0.99 * len(known)
    assert 0.9 < sum(score for _, score, _ in known) / len(known) < 1
    for syllables in (["θη", "σα", "ρω"], ["vzt", "pr", "kwo", "yib"], ["kol", "nam", "ril", "nor"]):
        other = [model.predict(" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60))))
                 for _ in range(100)]
        assert sum(rejected for *_, rejected in other) >= 90
        assert all(rejected == (score < 0.5) for _, score, rejected in other)


def test_labels_of_held_out_documents_are_not_used(spoken):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    other = spoken.withColumn("lang", F.when(held, "zz").otherwise(F.col("lang")))
    assert sorted(identify_languages(other).collect()) == sorted(identify_languages(spoken).collect())


def test_odd_rows(docs, no_docs, corpus):
    rows = identify_languages(docs).collect()
    assert len(rows) == len(corpus)
    letters = {i for i, text, *_ in corpus if any(c.isalpha() for c in text or "")}
    assert all((r.lang_pred == "und") == (r.doc_id not in letters) for r in rows if r.doc_id is not None)
    assert identify_languages(no_docs).count() == 0
    assert train([], []).predict("word") == ("und", 0.0, True)
