"""Audiences from daily summaries, and running totals over ranges of time."""

import datetime as dt
import random
from collections import defaultdict

from reelspark.operators.audience import audience_between, daily_audience, rolling_audience
from reelspark.operators.history import with_earlier_totals
from reelspark.plans.history import daily_audience_build, rolling_audience_counts
from tests.support import data_dir, duckdb_frame

DAY = 86_400
START = 9_496 * DAY  # 1996-01-01


def test_rolling_audiences_lie_near_the_exact_counts(spark):
    folder = data_dir("sf0.01")
    exact = {(r.day.date(), r.window_days): (r.n_users, r.n_movies) for r in duckdb_frame("""
        WITH valid AS (SELECT DATE '1970-01-01' + CAST(rated_at // 86400 AS INT) AS day, user_id, movie_id FROM ratings
                       WHERE rated_at >= epoch(TIMESTAMP '1996-01-01') AND rated_at < epoch(TIMESTAMP '2009-01-05')),
             days AS (SELECT unnest(generate_series((SELECT min(day) FROM valid), (SELECT max(day) FROM valid), INTERVAL 1 DAY))::DATE AS day)
        SELECT days.day, w AS window_days, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
        FROM days CROSS JOIN (VALUES (1), (7), (30)) AS windows(w) LEFT JOIN valid ON valid.day > days.day - w AND valid.day <= days.day
        GROUP BY ALL""", folder).itertuples()}
    got = {(r.day, r.window_days): (r.n_users, r.n_movies) for r in rolling_audience_counts(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for at in (0, 1):
        near = sum(abs(got[key][at] - exact[key][at]) <= 0.02 * exact[key][at] for key in exact)
        assert near >= 0.95 * len(exact)
    days = sorted(day for day, _ in exact)
    period = audience_between(daily_audience_build(spark, folder), days[0], days[29]).first()
    assert tuple(period) == got[days[29], 30]


def test_audience_of_few_rows_is_exact_and_repeats_change_nothing(spark):
    rows = [(1, 10, START), (2, 10, START + 5), (2, 11, START + 9 * DAY), (3, 12, 0), (4, 12, None)]
    schema = "user_id long, movie_id long, rated_at long"
    got = {(r.day, r.window_days): (r.n_users, r.n_movies)
           for r in rolling_audience(daily_audience(spark.createDataFrame(rows + rows, schema))).collect()}
    first = dt.date(1996, 1, 1)
    assert len(got) == 30 and got[first, 1] == (2, 1)
    assert got[first + dt.timedelta(8), 7] == (0, 0)
    assert got[first + dt.timedelta(9), 7] == (1, 1) and got[first + dt.timedelta(9), 30] == (2, 2)
    none = daily_audience(spark.createDataFrame([], schema))
    assert rolling_audience(none).count() == 0
    assert tuple(audience_between(none, first, first).first()) == (0, 0)


def test_earlier_totals_carry_over_ranges(spark):
    """One movie has most rows, so that its rows lie in several ranges."""
    rng = random.Random(3)
    rows = [(i, 1 if rng.random() < 0.7 else rng.randint(2, 5), rng.randint(1, 10) / 2, rng.randint(0, 300)) for i in range(2_000)]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    for keys, key in (([], lambda r: None), (["movie_id"], lambda r: r[1])):
        groups = defaultdict(list)
        for r in rows:
            groups[key(r)].append(r)
        expected = {r[0]: (len(e), sum(x[2] for x in e)) for r in rows for e in [[x for x in groups[key(r)] if x[3] < r[3]]]}
        got = with_earlier_totals(table, keys, "own")
        assert {r.user_id: (r.own_n, r.own_sum) for r in got.collect()} == expected
    assert with_earlier_totals(table.limit(0), [], "own").count() == 0


def test_earlier_totals_carry_over_the_days_of_large_keys(spark):
    rng = random.Random(4)
    rows = [(i, 1 if rng.random() < 0.7 else rng.randint(2, 5), rng.randint(1, 10) / 2, rng.randint(0, 5) * DAY // 2) for i in range(400)]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    for keys, at in (([], 4), (["movie_id"], 1)):
        earlier = {r[0]: [x[2] for x in rows if x[3] < r[3] and (at == 4 or x[at] == r[at])] for r in rows}
        got = with_earlier_totals(table, keys, "own", task_rows=100)
        assert {r.user_id: (r.own_n, r.own_sum) for r in got.collect()} == {i: (len(e), sum(e)) for i, e in earlier.items()}
