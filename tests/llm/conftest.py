import random

import pytest

#: Invented words, so that all texts here are made up for the tests.
SYLLABLES = ["ka", "lo", "mi", "re", "tun", "sa", "vel", "or", "pi", "den", "gar", "hu"]

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows with copies, near copies, shared passages, nulls, repeated rows and ids, ties and a
    column whose name clashes with one that the operators use."""
    rng = random.Random(5)
    passage = "\n".join(sentence(rng, 30) for _ in range(6))
    base = [sentence(rng, 120) for _ in range(6)]
    texts = [sentence(rng, rng.choice([1, 4, 5, 30, 200])) for _ in range(40)]
    texts += [f"{sentence(rng, 20)}\n{passage}\n{sentence(rng, 25)}" for _ in range(8)]
    for text in base:
        words = text.split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
    texts += [base[0]] * 12
    texts += ["", None, " \n\t ", "!?", "é", "Ωmega\x00x\x1fy ÀÉ", "a" * 700, "ab " * 400, "\n" * 50, sentence(rng, 9000)]
    rows = [(i, text, rng.choice(["xx", "yy", None]), rng.choice(["s1", "s2", "é", "s1", None]), "clash")
            for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], rows[50], (None, base[1], "xx", "s1", "clash"), (None, None, None, None, None),
             (7, base[2], "yy", "s2", "clash")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
