"""Scoring predictors by RMSE: many predictors in one aggregate pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.columns import clamp, n_scored, rmse
from reelspark.operators.features import FEATURES
from reelspark.operators.regression import fit_linear

# Blend weights searched: 0.10 to 1.00 by 0.05.
BLEND_STEPS = list(range(2, 21))


def blend_weights() -> list[float]:
    return [k / 20 for k in BLEND_STEPS]


def score_table(df: DataFrame, label: str, predictions: Mapping[str, Column],
                key: str = "method") -> DataFrame:
    """One row per predictor: ``key, rmse, n_scored`` from a single aggregation."""
    names = list(predictions)
    aggs = []
    for i, name in enumerate(names):
        aggs += [rmse(label, predictions[name]).alias(f"r{i}"),
                 n_scored(label, predictions[name]).alias(f"n{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{n}', r{i}, n{i}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {parts}) as ({key}, rmse, n_scored)")


def blend_prediction(beta: float, movie: str = "movie_mean_rating",
                     user: str = "user_mean_rating") -> Column:
    return F.lit(beta) * F.col(movie) + F.lit(1.0 - beta) * F.col(user)


def blend_search(df: DataFrame, label: str = "rating",
                 weights: Sequence[float] | None = None) -> DataFrame:
    """RMSE of beta * movie mean + (1 - beta) * user mean for each weight, on aligned rows.

    ``is_best`` marks the lowest RMSE, ties to the smallest weight.
    """
    weights = list(weights or blend_weights())
    aggs = []
    for i, b in enumerate(weights):
        aggs += [rmse(label, blend_prediction(b)).alias(f"r{i}"),
                 n_scored(label, blend_prediction(b)).alias(f"n{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"CAST({b!r} AS DOUBLE), r{i}, n{i}" for i, b in enumerate(weights))
    table = wide.selectExpr(f"stack({len(weights)}, {parts}) as (beta, rmse, n_scored)")
    # The table has one row per weight, so a window over all of it is tiny.
    best = F.min_by("beta", F.struct(F.col("rmse").isNull(), "rmse", "beta")).over(
        Window.partitionBy())
    return table.select("beta", "rmse", "n_scored", (F.col("beta") == best).alias("is_best"))


def leaderboard(train: DataFrame, test: DataFrame) -> DataFrame:
    """Seven predictors fitted on train and scored on test.

    With ``train`` and ``test`` the same table this is the in-sample leaderboard.

    The training mean rides along with the regression's moment aggregate.  The
    blend's weight is the best of 19 on train (ties to the smaller), so test
    labels never choose it.
    """
    fit, row = fit_linear(train, "rating", FEATURES, extra=[F.avg("rating").alias("_mean")])
    p = fit.prediction()
    fixed = {
        "just_the_average": F.lit(row["_mean"]).cast("double"),
        "user_mean": F.col("user_mean_rating"),
        "movie_mean": F.col("movie_mean_rating"),
        "linear_regression": p,
        "linear_regression_limited": clamp(p),
        "additive_model": p}
    weights = blend_weights()
    tuned = {r.method: r.rmse for r in score_table(
        train, "rating", {f"blend_{i}": blend_prediction(b) for i, b in enumerate(weights)}).collect()}
    best = min(range(len(weights)), key=lambda i: (tuned[f"blend_{i}"] is None, tuned[f"blend_{i}"] or 0, weights[i]))
    scores = {r.method: r for r in score_table(
        test, "rating", {**fixed, "movie_user_blend": blend_prediction(weights[best])}).collect()}
    order = ["just_the_average", "user_mean", "movie_mean", "movie_user_blend",
             "linear_regression", "linear_regression_limited", "additive_model"]
    rows = [(m, scores[m].rmse, scores[m].n_scored) for m in order]
    return test.sparkSession.createDataFrame(rows, "method string, rmse double, n_scored long")
