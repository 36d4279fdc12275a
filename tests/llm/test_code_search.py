"""Nearest codes against the distances to all codes."""

import random

from reelspark.llm.code_search import nearest_codes


def expected(rows, k):
    known = [(i, [x is not None and x > 0 for x in v]) for i, v in rows if i is not None and v is not None]
    out = []
    for own, code in known:
        if own % 10 == 0:
            near = sorted((sum(a != b for a, b in zip(code, other, strict=True)), i) for i, other in known if i != own)
            out += [(own, rank + 1, i, d) for rank, (d, i) in enumerate(near[:k])]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.7) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(900 + i, rows[i][1]) for i in range(1, 9)] + [(None, rows[0][1]), (301, None), (302, [None] * 40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for blocks in ({}, {"block_rows": 50, "query_rows": 1}):
        assert sorted(tuple(r) for r in nearest_codes(df, 7, every=10, **blocks).collect()) == expected(rows, 7)


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_codes(spark.createDataFrame([], schema)).count() == 0
    assert nearest_codes(spark.createDataFrame([(0, [1.0])], schema)).count() == 0
    assert [tuple(r) for r in nearest_codes(spark.createDataFrame([(0, [1.0]), (5, [-1.0, 2.0])], schema)).collect()] == [
        (0, 1, 5, 2)]
