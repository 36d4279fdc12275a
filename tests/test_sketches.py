"""Approximate queries against exact brute-force answers."""

import math

import pytest

from reelspark.operators.sketches import heavy_hitters
from reelspark.plans import inputs, profiles
from tests.support import data_dir, duckdb_frame

JOINED = """SELECT r.*, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("counters", [4000, 60])
def test_heavy_titles_bounds(spark, folder, counters):
    exact = duckdb_frame(f"SELECT title, count(*) AS c FROM ({JOINED}) GROUP BY title",
                         data_dir(folder))
    n = int(exact["c"].sum())
    counts = {(None if isinstance(t, float) or t is None else t): int(c)
              for t, c in zip(exact["title"], exact["c"])}
    joined = inputs.joined(spark, data_dir(folder)).repartition(7)
    got = {r.title: r for r in heavy_hitters(joined, "title", 0.01, counters).collect()}
    error = n / (counters + 1)
    for title, c in counts.items():
        if c >= 0.01 * n and error <= 0.001 * n:
            assert title in got, title
        if title in got:
            assert got[title].est_count <= c and c - got[title].est_count <= error
            assert math.isclose(got[title].share, got[title].est_count / n)
    if error <= 0.001 * n:
        assert all(counts[t] >= 0.009 * n for t in got)


def test_distinct_counts_within_two_percent(spark):
    folder = data_dir("sf0.1")
    exact = duckdb_frame("SELECT count(DISTINCT user_id) AS u, count(DISTINCT movie_id) AS m, "
                         "count(DISTINCT (user_id, movie_id)) AS p FROM ratings", folder).iloc[0]
    got = profiles.approx_distinct_counts(spark, folder).first()
    for approx, true in [(got.n_users, exact.u), (got.n_movies, exact.m), (got.n_pairs, exact.p)]:
        assert abs(approx - true) <= 0.02 * true


def test_quartiles_meet_rank_condition(spark):
    folder = data_dir("odd")
    rows = duckdb_frame(f"SELECT genres, rating FROM ({JOINED}) WHERE rating IS NOT NULL", folder)
    got = {r.genres: r for r in profiles.approx_genre_rating_quartiles(spark, folder).collect()}
    for genres, grp in rows.groupby("genres", dropna=False):
        key = None if isinstance(genres, float) else genres
        values = sorted(grp["rating"])
        n = len(values)
        r = got[key]
        assert r.n == n
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
