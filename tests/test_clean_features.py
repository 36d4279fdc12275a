"""Laws of the features and means built from the clean ratings, on made-up rows."""

import random

from reelspark.operators.features import leave_one_out_features

SCHEMA = "user_id long, movie_id long, rating double, title string, genres string"


def made_up(seed=4, users=30, movies=25):
    rng = random.Random(seed)
    return [(u, m, rng.randint(1, 10) / 2, f"Film {m} ({1990 + m})" if m % 9 else None, ["A", "B", None][m % 3])
            for u in range(users) for m in range(movies) if rng.random() < 0.4]


def test_a_rating_never_changes_its_own_features(spark):
    rows = made_up()
    before = {(r.user_id, r.movie_id): r[3:] for r in leave_one_out_features(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(before) == len(rows)
    for at in (0, len(rows) // 2):
        user, movie, rating, *rest = rows[at]
        changed = [*rows[:at], (user, movie, 5.5 - rating, *rest), *rows[at + 1:]]
        after = {(r.user_id, r.movie_id): r[3:] for r in leave_one_out_features(spark.createDataFrame(changed, SCHEMA)).collect()}
        assert after[user, movie] == before[user, movie]
        assert sum(after[key] != before[key] for key in before) > 10
