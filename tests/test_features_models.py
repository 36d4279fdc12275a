"""Features on hand-made rows, and the regression against NumPy least squares."""

import math

import numpy as np
import pytest

from reelspark.functions.numerics import student_t_two_sided_p
from reelspark.operators import joins
from reelspark.operators.features import FEATURES, in_sample_features, leave_one_out_features
from reelspark.operators.joins import with_catalogue
from reelspark.operators.regression import fit_linear
from reelspark.plans import modelling
from tests.support import data_dir

# Made-up catalogue and ratings for the test: shared titles, two years, no year, a
# rated movie missing from the catalogue.
CATALOGUE = [
    (1, "Alpha (1995)", "Drama"), (2, "Beta (1999)", "Drama"),
    (3, "Gamma (1984) (2001)", "Drama"), (4, "Delta (2003)", "Drama"),
    (5, "Echo: Part 2 (1990)", "Horror"), (6, "Alpha (1995)", "Comedy|Drama"),
    (7, "No Year", "Horror"),
]
RATINGS = [(1, 1, 5.0), (1, 2, 4.0), (1, 3, 4.5), (1, 4, 3.5), (1, 5, 1.0), (2, 1, 3.0),
           (2, 2, 2.0), (2, 6, 4.0), (3, 1, 4.0), (3, 5, 0.5), (3, 7, 2.5), (3, 99, 3.0)]
# user, movie -> movie mean, user mean, genre mean, user-genre first, user-genre row, year
EXPECTED = {
    (1, 1): (4.0, 3.6, 3.714286, 4.25, 4.25, 1995), (1, 2): (3.0, 3.6, 3.714286, 4.25, 4.25, 1999),
    (1, 3): (4.5, 3.6, 3.714286, 4.25, 4.25, 1984), (1, 4): (3.5, 3.6, 3.714286, 4.25, 4.25, 2003),
    (1, 5): (0.75, 3.6, 1.333333, 2.175, 2.175, 1990), (2, 1): (4.0, 3.0, 3.714286, 3.5, 3.5, 1995),
    (2, 2): (3.0, 3.0, 3.714286, 3.5, 3.0, 1999), (2, 6): (4.0, 3.0, 4.0, 3.5, 3.5, 1995),
    (3, 1): (4.0, 2.5, 3.714286, 3.25, 3.25, 1995), (3, 5): (0.75, 2.5, 1.333333, 1.625, 1.625, 1990),
    (3, 7): (2.5, 2.5, 1.333333, 1.625, 2.5, None), (3, 99): (3.0, 2.5, 3.0, 2.75, 2.75, None),
}


@pytest.fixture(scope="module")
def joined(spark):
    ratings = spark.createDataFrame([(u, m, r, 0) for u, m, r in RATINGS],
                                    "user_id long, movie_id long, rating double, rated_at long")
    movies = spark.createDataFrame(CATALOGUE, "movie_id long, title string, genres string")
    return with_catalogue(ratings, movies)


@pytest.mark.parametrize("fallback", ["first", "row"])
def test_hand_made_features(joined, fallback):
    rows = in_sample_features(joined, fallback).collect()
    assert len(rows) == len(RATINGS)
    for r in rows:
        mm, um, gm, first, own, year = EXPECTED[(r.user_id, r.movie_id)]
        assert math.isclose(r.movie_mean_rating, mm, abs_tol=1e-6)
        assert math.isclose(r.user_mean_rating, um, abs_tol=1e-6)
        assert math.isclose(r.genre_mean_rating, gm, abs_tol=1e-6)
        want = first if fallback == "first" else own
        assert math.isclose(r.user_genre_mean, want, abs_tol=1e-6), (r, want)
        assert r.year == year


def test_feature_row_count_kept(spark):
    t = modelling.featured_table(spark, data_dir("odd"))
    raw = spark.read.parquet(data_dir("odd") + "/ratings.parquet")
    assert t.count() == raw.count()


@pytest.fixture(scope="module")
def labelled_frame(spark):
    t = modelling.labelled(spark, data_dir("sf0.01"))
    return t, t.select("rating", *FEATURES).toPandas()


def test_regression_matches_numpy(spark, labelled_frame):
    t, pdf = labelled_frame
    fit, _ = fit_linear(t, "rating", FEATURES)
    complete = pdf.dropna()
    x = np.column_stack([np.ones(len(complete))] + [complete[f].to_numpy(float) for f in FEATURES])
    y = complete["rating"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert fit.n_rows == len(complete)
    assert math.isclose(fit.intercept, beta[0], rel_tol=1e-6, abs_tol=1e-8)
    for f, b in zip(FEATURES, beta[1:]):
        assert math.isclose(fit.coefficients[f], b, rel_tol=1e-5, abs_tol=1e-8), f
    resid = y - x @ beta
    dof = len(y) - x.shape[1]
    sigma2 = resid @ resid / dof
    cov = sigma2 * np.linalg.inv(x.T @ x)
    for term, se in zip(["intercept"] + FEATURES, np.sqrt(np.diag(cov))):
        assert math.isclose(fit.std_errors[term], se, rel_tol=1e-4), term
    for term in ["intercept"] + FEATURES:
        t_val = fit.t_values[term]
        assert math.isclose(fit.p_values[term], student_t_two_sided_p(t_val, dof), rel_tol=1e-9)


def test_aliased_feature_is_left_out(spark):
    df = spark.createDataFrame([(float(i), float(i % 3), 2.0 * (i % 3) + 1.0, float(i * i % 7))
                                for i in range(40)], "y double, a double, b double, c double")
    fit, _ = fit_linear(df, "y", ["a", "b", "c"])
    assert fit.coefficients["b"] is None
    assert fit.coefficients["a"] is not None and fit.coefficients["c"] is not None


def test_additive_model_equals_least_squares(spark, labelled_frame):
    t, _ = labelled_frame
    fit, _ = fit_linear(t, "rating", FEATURES)
    glm = modelling.additive_model(t)
    assert math.isclose(glm.intercept, fit.intercept, rel_tol=1e-5, abs_tol=1e-7)
    for f, c in zip(FEATURES, glm.coefficients):
        assert math.isclose(c, fit.coefficients[f], rel_tol=1e-4, abs_tol=1e-7)


def test_clamping_never_hurts_in_range_labels(spark):
    out = {r.method: r for r in modelling.regression_rmse_clamped(spark, data_dir("sf0.01")).collect()}
    assert out["linear_regression_limited"].rmse <= out["linear_regression"].rmse + 1e-12
    assert out["linear_regression"].n_scored == out["linear_regression_limited"].n_scored


def test_leaderboard_has_seven_methods(spark):
    board = modelling.leaderboard_in_sample(spark, data_dir("sf0.01")).collect()
    assert len(board) == 7
    by = {r.method: r.rmse for r in board}
    assert math.isclose(by["additive_model"], by["linear_regression"], rel_tol=1e-12)
    assert by["linear_regression"] < by["just_the_average"]


def test_box_stats_against_numpy(spark):
    scored = modelling.scored(spark, data_dir("sf0.01"))
    box = {r.rating: r for r in modelling.diagnostics.box_stats(scored).collect()}
    pdf = scored.select("rating", "estimate").toPandas().dropna()
    for rating, grp in pdf.groupby("rating"):
        e = np.sort(grp["estimate"].to_numpy())
        q1, med, q3 = np.quantile(e, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = box[rating]
        assert r.n == len(e)
        assert math.isclose(r.q1, q1, rel_tol=1e-9) and math.isclose(r.q3, q3, rel_tol=1e-9)
        assert math.isclose(r.median, med, rel_tol=1e-9)
        assert math.isclose(r.lower_whisker, e[e >= lo].min(), rel_tol=1e-12)
        assert math.isclose(r.upper_whisker, e[e <= hi].max(), rel_tol=1e-12)
        assert r.n_outliers == int(((e < lo) | (e > hi)).sum())


@pytest.mark.parametrize("buckets, final_rows", [(4096, 50_000), (4, 3)])
def test_exact_quantiles_against_numpy(spark, buckets, final_rows):
    from reelspark.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=300), np.full(40, 0.25), rng.integers(0, 5, 60)])
    groups = rng.integers(0, 3, len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)] + [(9, 1.0)],
                               "g long, v double")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], buckets,
                                           final_rows).collect()}
    for g in range(3):
        want = np.quantile(values[groups == g], [0.25, 0.5, 0.75])
        assert np.allclose([got[g].q0, got[g].q1, got[g].q2], want, rtol=1e-12)
    assert got[9].n == 1 and got[9].q1 == 1.0


def test_rows_are_shuffled_once_for_all_features(spark):
    rows = spark.range(12_000).selectExpr("id AS user_id", "id % 5 AS movie_id", "3.0D AS rating", "id AS rated_at",
                                          "'A (1999)' AS title", "'Drama' AS genres")
    plan = in_sample_features(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert "SortMergeJoin" not in plan


def test_features_tell_how_many_rows_a_user_has_in_the_genres(spark):
    rows = [(1, 1, 4.0, 10, "A (1990)", "X"), (1, 2, None, 11, "B (1991)", "X"), (1, 3, 2.0, 12, "C (1992)", None), (2, 1, 5.0, 13, "A (1990)", "X")]
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long, title string, genres string")
    got = in_sample_features(table, counts=True).select("user_id", "movie_id", "cell_rows").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2), (1, 2, 2), (1, 3, 1), (2, 1, 1)]


def test_tasks_that_sort_rows_stay_small(spark, monkeypatch):
    rows = spark.range(2_000).selectExpr("id AS user_id", "id % 7 AS movie_id", "id % 5 + 0.5D AS rating", "'A (1999)' AS title", "'Drama' AS genres")
    monkeypatch.setattr(joins, "TASK_ROWS", 20)
    assert leave_one_out_features(rows).rdd.getNumPartitions() == 100
