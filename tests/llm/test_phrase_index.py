"""Passages of test items against a search of every place, in made-up texts."""

import re

import pytest

from reelspark.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items):
    """``(doc_id, n_words, n_hit, items)`` of each row, by trying every place."""
    passages = set()
    for item, text in items:
        found = words(text)
        n = min(10, len(found))
        if n:
            passages |= {(item, tuple(found[i:i + n])) for i in range(len(found) - n + 1)}
    out = []
    for doc, text in rows:
        found = words(text)
        hit, of = set(), set()
        for item, passage in passages:
            for at in range(len(found) - len(passage) + 1):
                if tuple(found[at:at + len(passage)]) == passage:
                    hit |= set(range(at, at + len(passage)))
                    of.add(item)
        out.append((doc, len(found), len(hit), sorted(str(i) for i in of if i is not None)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def items(corpus):
    long = [text for _, text, *_ in corpus if text and len(text.split()) > 100]
    return [(1, " ".join(long[0].split()[20:60])), (10, " ".join(long[1].split()[:12]).upper()), (2, "é"), (3, None),
            (4, ""), (5, " ".join(long[2].split()[3:10])), (6, "ab " * 14), (7, "a b absent words"),
            (None, " ".join(long[3].split()[5:25])), (2, "é"), (8, long[0][:300] + " " + long[4][:300])]


def test_equals_trying_every_place(spark, docs, corpus, items):
    found = phrase_index.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr)
    assert got == expected([row[:2] for row in corpus], items)
    assert sum(n_hit > 0 for _, _, n_hit, _ in got) > 5


def test_reworded_passages_are_near(spark):
    item = "seven quiet otters carried bright copper kettles across frozen marble harbours before sunrise"
    shuffled = "before sunrise the otters had seven kettles of copper and carried them over frozen harbours of marble quiet bright across"
    docs = [(1, f"and so {shuffled}"), (2, "otters and kettles"), (3, "otters " + "x " * 60 + shuffled[30:]), (4, item)]
    found = phrase_index.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame([(9, item)], "item_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].near_items == ["9"] and rows[1]["items"] == []
    assert rows[4].near_items == ["9"] and rows[4].n_hit == len(item.split())
    assert rows[2].near_items == []


def test_no_rows(spark, no_docs, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.find_items(no_docs, none).count() == 0
    rows = phrase_index.find_items(docs, none).collect()
    assert len(rows) == docs.count() and not any(r.n_hit or r["items"] or r.near_items for r in rows)


def test_plan_has_no_python(spark, docs, items):
    found = phrase_index.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert "Python" not in found._jdf.queryExecution().toString()
