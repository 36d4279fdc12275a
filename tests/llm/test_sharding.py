"""Shards against the laws of bounded loads."""

from collections import Counter, defaultdict

import pytest

from reelspark.llm.ordering import running_total
from reelspark.llm.sharding import shard_documents


def test_every_row_gets_a_slot_and_counts_are_even(docs, corpus):
    rows = shard_documents(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in corpus)
    assert {r.doc_id: r.size for r in rows if r.doc_id is not None and r.doc_id != 7} == {
        i: len((text or "").encode()) + 1 for i, text, *_ in corpus if i is not None and i != 7}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("slack", [0.1, 0.5])
def test_slack_bounds_shards_and_movement(spark, slack):
    docs = spark.range(4000).selectExpr("id as doc_id", "cast(id * 7919 as string) as text")
    eight = {r.doc_id: r.shard for r in shard_documents(docs, 8, slack=slack).collect()}
    nine = {r.doc_id: r.shard for r in shard_documents(docs, 9, slack=slack).collect()}
    assert max(Counter(eight.values()).values()) <= 500 * (1 + slack) + 1
    moved = sum(eight[i] != nine[i] for i in eight)
    assert moved < 0.45 * len(eight)  # hashing modulo the shard count moves 8 of 9


def test_no_rows(no_docs):
    assert shard_documents(no_docs).count() == 0


def test_running_total_does_not_depend_on_cells(spark):
    df = spark.range(3000).selectExpr("id % 3 = 0 as g", "xxhash64(id) as h", "id % 7 as w", "id").cache()
    one = running_total(df, "g", "h", ["id"], "w", rows_per_cell=10 ** 9).select("id", "before").collect()
    many = running_total(df, "g", "h", ["id"], "w", rows_per_cell=13).select("id", "before").collect()
    assert sorted(one) == sorted(many)
    total, expected = defaultdict(int), {}
    for r in sorted(df.collect(), key=lambda r: r.h):
        expected[r.id] = total[r.g]
        total[r.g] += r.w
    assert dict(one) == expected
