"""Groups of near duplicates against all pairs of full shingle sets."""

import random
import re

import pandas as pd

import corpus_pipeline
from tests.llm.conftest import sentence
from reelspark.llm import near_dedup
from reelspark.llm.components import connected_components
from reelspark.llm.near_dedup import keep_first, near_duplicates

WORD = re.compile("[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows, percent=85):
    """Smallest id reachable over links, by comparing all pairs."""
    sets, label = [shingle_set(text) for _, text in rows], list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                label[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return [(doc_id, len(sets[i]), least.get(top(i))) for i, (doc_id, _) in enumerate(rows)]


def found(df, percent=85):
    return sorted([(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(df, percent).collect()], key=str)


def test_groups(docs, corpus, no_docs):
    assert found(docs) == sorted(groups([r[:2] for r in corpus]), key=str)
    kept = keep_first(docs)
    assert kept.schema == docs.schema
    sets = [shingle_set(r.text) for r in kept.collect()]
    assert not any(a and 100 * len(a & b) >= 85 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert near_duplicates(no_docs).count() == keep_first(no_docs).count() == 0


def test_chains_of_copies_in_large_buckets(spark, monkeypatch):
    """Copies that are linked through others only, in buckets compared block by block."""
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rng, rows = random.Random(2), []
    words = sentence(rng, 90).split()
    for i in range(150):
        if rng.random() < 0.7:
            words[rng.randrange(90)] = sentence(rng, 1)
        rows.append((1000 - i, " ".join(words)))
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == sorted(groups(rows), key=str)


def test_similarity_is_a_choice(spark):
    """Pairs of every similarity around two limits, found at each as by comparing all pairs."""
    rng, rows = random.Random(6), []
    for i in range(120):
        words = sentence(rng, 200).split()
        rows.append((2 * i, " ".join(words)))
        start = rng.randrange(100)
        for at in range(start, start + 10 + i % 12):
            words[at] = sentence(rng, 1) + "x"
        rows.append((2 * i + 1, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    strict, wide = groups(rows, 85), groups(rows, 80)
    assert len({r[2] for r in wide}) < len({r[2] for r in strict}) < len(rows)
    assert found(df, 85) == sorted(strict, key=str) and found(df, 80) == sorted(wide, key=str)


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    words = sentence(random.Random(9), 204).split()
    # 18 of 200 shingles differ on each side: a similarity of 182 / 218.
    rows = [(1, " ".join(words)), (2, " ".join([*words[:80], *[f"new{i}" for i in range(14)], *words[94:]]))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert [r.doc_id for r in kept.collect()] == [1]


def test_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    table = pd.Series({n: n for e in edges for n in e})
    for _ in range(100):
        for a, b in edges:
            table[a] = table[b] = min(table[a], table[b])
    loops = {a for a, b in edges if a == b} - {n for a, b in edges if a != b for n in (a, b)}
    assert found == table.drop(list(loops)).to_dict()
