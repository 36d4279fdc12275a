"""Hidden latest ratings: which they are, whether lists hold them, and how well tastes predict them."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from reelspark.operators.backtest import PLAIN_LISTS, hit_table, plain_list_hits
from reelspark.operators.latest import hide_latest
from reelspark.operators.recommend import top_unseen
from reelspark.plans.ingest import clean_ratings_build
from tests.support import data_dir

SCHEMA = "user_id long, movie_id long, rating double, rated_at long"


def made_up(seed=8, users=80, movies=40):
    rng = random.Random(seed)
    return [(u, m, rng.randint(1, 10) / 2, rng.randint(0, 20)) for u in range(users) for m in range(movies)
            if rng.random() < (0.02 if u % 9 == 0 else 0.4) * (2 if m < 5 else 1)]


def test_plain_lists_against_lists_written_out(spark):
    rows = made_up()
    of_user = defaultdict(list)
    for r in rows:
        of_user[r[0]].append(r)
    hidden = {u: max(own, key=lambda r: (r[3], r[1])) for u, own in of_user.items() if len(own) >= 5}
    assert len(hidden) < len(of_user)
    shown = [r for r in rows if hidden.get(r[0]) != r]
    ratings = defaultdict(list)
    for r in shown:
        ratings[r[1]].append(r[2])
    orders = {"most_rated": sorted(ratings, key=lambda m: (-len(ratings[m]), m)),
              "best_mean": sorted(ratings, key=lambda m: (-sum(ratings[m]) / len(ratings[m]), m))}
    expected = {u: tuple(row[1] in [m for m in orders[name] if (u, m) not in {r[:2] for r in shown}][:10] for name in PLAIN_LISTS)
                for u, row in hidden.items()}

    hits = plain_list_hits(hide_latest(spark.createDataFrame(rows, SCHEMA)))
    got = hits.collect()
    assert {r.user_id: (r.most_rated, r.best_mean) for r in got} == expected
    assert {r.user_id: (r.movie_id, r.rating) for r in got} == {u: r[1:3] for u, r in hidden.items()}
    table = {r["list"]: r for r in hit_table(hits, list(PLAIN_LISTS)).collect()}
    assert table["most_rated"].n_hits == sum(e[0] for e in expected.values()) and table["most_rated"].n_users == len(hidden)
