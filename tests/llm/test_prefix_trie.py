"""The prefix trie against one built from lists, for made-up conversations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from reelspark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, ids):
    """``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens)`` of each prefix."""
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(set)
    for conv in {i for i in ids if i is not None} | set(turns):
        path = tuple(turn[2:] for turn in sorted(turns[conv]))
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        below = [totals(child) for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    return sorted((min(of), len(path), min(members[path[:-1]]) if path else None, len(of), len(children[path]), *totals(path))
                  for path, of in members.items())


def found(nodes):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return sorted(tuple(r) for r in nodes.select(*columns).collect())


@pytest.mark.parametrize("shard_rows", [20_000, 50])
def test_equals_trie_of_lists(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    rng = random.Random(4)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["so", "and then", "", "a b c"]), "clash"))
    rows += [(200, None, None, None, "x"), (201, 0, "", "", "x"), (None, 1, "user", "so", "x"), (202, None, "user", "so", "x")]
    rows += [(300, turn, "user", f"turn {turn % 7}", "x") for turn in range(400)]
    rows += [(301, turn, "user", f"turn {turn % 7}", "x") for turn in range(390)]
    ids = [(row[0],) for row in rows] + [(999,), (-5,)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    nodes, ends = prefix_trie.prefix_trie(df, spark.createDataFrame(ids, "conv_id long"))
    assert found(nodes) == expected(rows, [i for i, in ids])
    assert ends.count() == len({i for i, in ids if i is not None})
    longest = {r.node: r.depth for r in nodes.collect()}
    assert {r.conv_id: longest[r.node] for r in ends.collect()}[300] == 400


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    nodes, ends = prefix_trie.prefix_trie(none, none)
    assert nodes.count() == ends.count() == 0
    nodes, _ = prefix_trie.prefix_trie(none, spark.createDataFrame([(7,), (8,)], "conv_id long"))
    assert found(nodes) == [(7, 0, None, 2, 0, 1, 0)]


def test_slots_are_a_minimal_perfect_hash():
    digests = np.unique(np.random.default_rng(2).integers(0, 1 << 63, (5_000, 2), dtype=np.uint64), axis=0)
    table = prefix_trie.DigestTable(digests)
    assert sorted(table.slots(digests)) == list(range(len(digests)))
    assert (table.digests[table.slots(digests[:100])] == digests[:100]).all()
