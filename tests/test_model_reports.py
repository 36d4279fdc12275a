"""Reports on the regression against pandas and NumPy over the featured table."""

import numpy as np
import pandas as pd
import pytest

from reelspark.operators.features import FEATURES
from reelspark.plans import modelling, splits
from tests.support import data_dir

REDUCED = [f for f in FEATURES if f != "user_genre_mean"]


def least_squares(rows, features):
    """Intercept and coefficients over complete rows."""
    rows = rows.dropna(subset=[*features, "rating"])
    x = np.column_stack([np.ones(len(rows)), rows[features].astype(float)])
    return np.linalg.lstsq(x, rows["rating"], rcond=None)[0]


def predict(beta, rows, features):
    return beta[0] + rows[features].astype(float).to_numpy() @ beta[1:]


def rmse(rows, estimate):
    return float(np.sqrt(np.nanmean((rows["rating"] - estimate) ** 2)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scored(request, spark):
    folder = data_dir(request.param)
    rows = modelling.labelled(spark, folder).toPandas()
    beta = least_squares(rows, FEATURES)
    return folder, rows.assign(estimate=predict(beta, rows, FEATURES)), beta


def test_term_contributions(spark, scored):
    folder, rows, beta = scored
    got = {r.term: r for r in modelling.term_contributions(spark, folder).collect()}
    parts = beta[1:] * rows[FEATURES].astype(float).mean().to_numpy()
    assert got["intercept"].contribution == pytest.approx(beta[0], rel=1e-5)
    assert [got[f].contribution for f in FEATURES] == pytest.approx(list(parts), rel=1e-5, abs=1e-8)
    assert {round(r.total, 6) for r in got.values()} == {round(beta[0] + parts.sum(), 6)}


def test_residuals_and_calibration(spark, scored):
    folder, rows, _ = scored
    got = modelling.regression_residuals(spark, folder).toPandas()
    keys = ["user_id", "movie_id", "rating", "rated_at", "estimate"]
    got, expected = (t.sort_values(keys).reset_index(drop=True) for t in (got, rows))
    assert np.allclose(got["estimate"], expected["estimate"], atol=1e-6, equal_nan=True)
    assert np.allclose(got["residual"], expected["rating"] - expected["estimate"], atol=1e-6, equal_nan=True)
    table = modelling.calibration_by_rating(spark, folder).toPandas().set_index("rating").sort_index()
    groups = rows.dropna(subset=["estimate"]).groupby("rating")["estimate"]
    assert (table["n"] == groups.size()).all()
    assert np.allclose(table["mean_estimate"], groups.mean(), atol=1e-6)
    assert np.allclose(table["sd_estimate"].astype(float), groups.std(), atol=1e-6, equal_nan=True)


def test_ablation(spark, scored):
    folder, rows, _ = scored
    got = {r.model: r.rmse for r in modelling.ablation_in_sample(spark, folder).collect()}
    assert got["full"] == pytest.approx(rmse(rows, rows["estimate"]), rel=1e-6)
    reduced = predict(least_squares(rows, REDUCED), rows, REDUCED)
    assert got["without_user_genre"] == pytest.approx(rmse(rows, reduced), rel=1e-6)


def test_truncated_error(spark, scored):
    folder, rows, _ = scored
    genres = rows["genres"].where(rows["genres"].notna(), "<null>")
    ranks = {"user_activity_rank": rows["user_id"].map(rows.groupby("user_id").size().rank()),
             "movie_mean": rows["movie_mean_rating"], "user_mean": rows["user_mean_rating"],
             "genre_rank": genres.map(rows.groupby(genres)["genre_mean_rating"].first().rank())}
    squared = (rows["rating"] - rows["estimate"]) ** 2
    got = modelling.truncated_error_by_group(spark, folder).toPandas()
    for name, value in ranks.items():
        table = pd.DataFrame({"value": value, "sq": squared, "cut": np.floor(squared)}).dropna(subset=["sq"]).groupby(
            "value").agg(n=("sq", "size"), sq=("sq", "mean"), cut=("cut", "mean")).reset_index()
        some = got[got["grouping"] == name].sort_values("value").reset_index(drop=True)
        assert np.allclose(some["value"], table["value"]) and (some["n"] == table["n"]).all()
        assert np.allclose(some["mean_sq"], table["sq"], atol=1e-6)
        # A squared error may fall on either side of a whole number in the last digits.
        assert (np.abs(some["mean_trunc_sq"] - table["cut"]) < 1e-6).mean() > 0.99


def test_validation_scores(spark):
    """The leak-free score uses means of the development rows, the leaky one those of validation itself."""
    folder = data_dir("sf0.001")
    train, _ = splits._train_test(spark, folder)
    beta = least_squares(train.toPandas(), FEATURES)
    development, validation = (t.toPandas() for t in (splits.development(spark, folder), splits.validation(spark, folder)))
    for rows in (development, validation):
        rows["genres"] = rows["genres"].where(rows["genres"].notna(), "<null>")

    def score(reference, fallback):
        rows = validation.dropna(subset=["rating"]).copy()
        for key, name in (("movie_id", "movie"), ("user_id", "user"), ("genres", "genre")):
            rows[f"{name}_mean_rating"] = rows[key].map(reference.groupby(key)["rating"].mean()).fillna(reference["rating"].mean())
        rows["own"] = (rows["user_mean_rating"] + rows["movie_mean_rating"]) / 2
        cells = reference.groupby(["user_id", "genres"])["rating"].agg(["size", "mean"]).reset_index()
        rows = rows.merge(cells, on=["user_id", "genres"], how="left")
        if fallback == "first":  # the value of the cell's row with the smallest movie id
            rows["own"] = rows.sort_values("movie_id").groupby(["user_id", "genres"])["own"].transform("first")
        rows["user_genre_mean"] = rows["mean"].where(rows["size"] >= 4, rows["own"])
        rows["year"] = rows["title"].str.extract(r"\(([0-9]{4})\)")[0].astype(float)
        return rmse(rows, predict(beta, rows, FEATURES).clip(0.5, 5))

    assert splits.leak_free_validation_score(spark, folder).first().rmse == pytest.approx(score(development, "row"), rel=1e-6)
    assert splits.validation_score_leaky(spark, folder).first().rmse == pytest.approx(score(validation, "first"), rel=1e-6)
