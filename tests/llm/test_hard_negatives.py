"""Hard negatives against scoring all pairs."""

import math
import random

import pytest

from reelspark.llm import hard_negatives


def expected(rows, every, positives=5, negatives=5):
    known = {}
    for i, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2], r[1])):
        if all(x is not None and math.isfinite(x) for x in vector):
            known.setdefault(i, (str(label), [math.floor(256 * x) for x in vector]))
    out = []
    for anchor in (i for i in known if i % every == 0):
        label, query = known[anchor]
        scored = sorted((-sum(a * b for a, b in zip(query, vector, strict=False)), i, of)
                        for i, (of, vector) in known.items() if i != anchor)
        for s, positive, _ in [row for row in scored if row[2] == label][:positives]:
            hard = [row for row in scored if row[2] != label and 80 * -s <= 100 * -row[0] <= 100 * -s][:negatives]
            out += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("scored_rows", [1_024, 1])
def test_equals_all_pairs(spark, monkeypatch, scored_rows):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2])) for i in range(400)]
    rows += [(400 + i, rows[i][1], 1) for i in range(0, 60, 5)]
    rows += [(500, [1.0], 0), (501, [], 1), (503, None, 0), (504, [math.nan] * 12, 0), (505, [math.inf] * 12, 0),
             (506, [None] * 12, 0), (507, rows[0][1], None), (None, rows[0][1], 0), (20, rows[3][1], 2), rows[40], rows[41]]
    df = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, label int, rank string")
    if scored_rows == 1:  # searches that end as early as the bounds allow, over blocks of queries
        monkeypatch.setattr(hard_negatives, "SCORED_ROWS", 1)
        monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 7)
    got = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(df, every=10).collect())
    assert got == expected(rows, 10)
    assert len(got) > 200


def test_cells_come_by_falling_bound_and_hold_it():
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 10)).round(2)
    books = [hard_negatives.codebook(vectors[:, :5]), hard_negatives.codebook(vectors[:, 5:])]
    index = hard_negatives.MultiIndex(pd.DataFrame({"vec_id": range(500), "label": "a", "vector": list(vectors)}), books)
    for query in vectors[:20]:
        cells = list(index.cells(query))
        bounds = [bound for bound, _ in cells]
        assert bounds == sorted(bounds, reverse=True)
        seen = 0
        for bound, cell in cells:
            at = slice(index.starts[cell], index.starts[cell + 1])
            seen += at.stop - at.start
            assert (index.vectors[at] @ query <= bound).all()
        assert seen == 500


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(0, [1.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 2)]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema)).count() == 0
