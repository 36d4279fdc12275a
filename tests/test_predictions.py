"""Recommendations and predictions against plain pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelspark.operators import recommend
from reelspark.operators.features import RatingFeatures
from reelspark.operators.ranking import numbered
from reelspark.operators.regression import LinearFit
from reelspark.plans import feed, inputs, modelling, predictions
from reelspark.sources.tables import FEED_SCHEMA
from reelspark.streaming.predictions import FeedPredictions, daily_errors
from tests.support import data_dir


def joined(ratings, movies):
    rows = ratings.merge(movies, on="movie_id", how="left")
    rows["genres"] = rows["genres"].where(rows["genres"].notna(), "<null>")
    return rows


def predict_pairs(ratings, movies, pairs, terms):
    """Predictions for rows of ``user_id, movie_id``; missing means are the overall one."""
    rows = joined(ratings, movies)
    g = rows["rating"].mean()
    pairs = joined(pairs, movies)
    pairs["year"] = pairs["title"].str.extract(r"\(([0-9]{4})\)")[0].astype(float)
    for key, name in (("movie_id", "movie"), ("user_id", "user"), ("genres", "genre")):
        pairs[f"{name}_mean_rating"] = pairs[key].map(rows.groupby(key)["rating"].mean()).fillna(g)
    cells = rows.groupby(["user_id", "genres"])["rating"].agg(["size", "mean"])
    cells = cells[(cells["size"] >= 4) & cells["mean"].notna()]["mean"].rename("cell").reset_index()
    pairs = pairs.merge(cells, on=["user_id", "genres"], how="left")
    pairs["user_genre_mean"] = pairs["cell"].fillna((pairs["user_mean_rating"] + pairs["movie_mean_rating"]) / 2)
    pairs["prediction"] = terms["intercept"] + sum((v or 0) * pairs[f] for f, v in terms.items() if f != "intercept")
    return pairs


def best_unseen(ratings, movies, terms, k=10):
    pairs = pd.MultiIndex.from_product([ratings["user_id"].unique(), movies["movie_id"]], names=["user_id", "movie_id"])
    pairs = pairs.difference(pd.MultiIndex.from_frame(ratings[["user_id", "movie_id"]])).to_frame(index=False)
    pairs = predict_pairs(ratings, movies, pairs, terms).dropna(subset=["prediction"])
    pairs = pairs.sort_values(["user_id", "prediction", "movie_id"], ascending=[True, False, True])
    pairs["rank"] = pairs.groupby("user_id").cumcount() + 1
    return pairs[pairs["rank"] <= k]


def check_recommendations(got, expected):
    got = got.sort_values(["user_id", "rank"]).reset_index(drop=True)
    expected = expected.reset_index(drop=True)
    assert len(got) == len(expected)
    assert (got[["user_id", "rank"]].to_numpy() == expected[["user_id", "rank"]].to_numpy()).all()
    assert np.allclose(got["estimate"], expected["prediction"].clip(0.5, 5), atol=1e-9)
    # Sums taken in another order may swap predictions that are equal to the last digits.
    close = expected.groupby("user_id")["prediction"].diff().abs().fillna(1) < 1e-9
    close |= close.shift(-1, fill_value=False) | (expected["rank"] == 10)
    assert (got["movie_id"] == expected["movie_id"])[~close].all()
    assert (got["movie_id"] == expected["movie_id"]).mean() > 0.99


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_equal_brute_force(spark, folder):
    path = data_dir(folder)
    got = predictions.recommend_unseen_movies(spark, path)
    ratings, movies = (inputs.table(spark, path, t).toPandas() for t in ("ratings", "movies"))
    fit = modelling.regression(modelling.labelled(spark, path))
    terms = {"intercept": fit.intercept} | fit.coefficients
    check_recommendations(got.toPandas(), best_unseen(ratings, movies, terms))
    assert got.join(inputs.ratings(spark, path), ["user_id", "movie_id"]).count() == 0


def test_recommendations_read_on_where_much_was_seen(spark, monkeypatch):
    """Users who rated nearly everything, ties, a genre of one movie, no year and no ratings."""
    rng = np.random.default_rng(6)
    movies = [(m, f"Film {m} ({1950 + m % 50})" if m % 23 else "No year", ["A", "B", "A|B", None, "C"][m * m % 5]) for m in range(400)]
    rows = [(u, int(m), float(rng.integers(1, 11)) / 2 if m % 11 else None, 0)
            for u, n in ((0, 395), (1, 300), (2, 390), (3, 5), (4, 1), (5, 60)) for m in rng.permutation(400)[:n]]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    catalogue = spark.createDataFrame(movies, "movie_id long, title string, genres string")
    terms = {"intercept": -0.3, "movie_mean_rating": 0.4, "user_mean_rating": 0.5, "genre_mean_rating": -0.2,
             "user_genre_mean": 0.6, "year": -0.001}
    fit = LinearFit([f for f in terms if f != "intercept"], terms["intercept"], {f: v for f, v in terms.items() if f != "intercept"})
    model = RatingFeatures(with_global_mean=True).fit(ratings.join(catalogue, "movie_id", "left"))
    expected = best_unseen(ratings.toPandas(), catalogue.toPandas(), terms)
    plans = []
    monkeypatch.setattr(recommend, "materialize", lambda df, name: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or predictions_written(df, name))
    got = recommend.top_unseen(ratings, catalogue, model, fit)
    check_recommendations(got.toPandas(), expected)
    assert len([p for p in plans if "place" in p]) >= 3
    assert not any("CartesianProduct" in p or "NestedLoop" in p for p in plans)


def predictions_written(df, name):
    from reelspark.sources.snapshot import materialize
    return materialize(df, name)


def feed_events(path, spark):
    """The first delivery of each event with its features, in pandas."""
    tables = [inputs.table(spark, path, t).toPandas() for t in ("ratings", "movies", "rating_feed")]
    ratings, movies, feed = tables
    events = feed.sort_values("arrival_time").drop_duplicates("event_id")
    return ratings, movies, events


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segmented_regression_equals_separate_fits(spark, folder):
    path = data_dir(folder)
    train = modelling.labelled(spark, path).toPandas()
    features = [f for f in train.columns if f.endswith(("mean_rating", "genre_mean")) or f == "year"]
    ratings, movies, events = feed_events(path, spark)
    sizes = joined(ratings, movies).groupby(["user_id", "genres"]).size()

    def dense(rows):
        keys = pd.MultiIndex.from_arrays([rows["user_id"], rows["genres"].where(rows["genres"].notna(), "<null>")])
        return sizes.reindex(keys).fillna(0).to_numpy() >= 4

    train = train.dropna(subset=features)
    new = predict_pairs(ratings, movies, events, {"intercept": 0.0}).dropna(subset=[*features, "rating"])
    train["dense"], new["dense"] = dense(train), dense(new)

    def estimates(rows, of):
        x = np.column_stack([np.ones(len(rows)), rows[features].astype(float)])
        beta = np.linalg.lstsq(x, rows["rating"], rcond=None)[0]
        return np.clip(np.column_stack([np.ones(len(of)), of[features].astype(float)]) @ beta, 0.5, 5)

    new["common"] = estimates(train, new)
    new["own"] = np.where(new["dense"], estimates(train[train["dense"]], new), estimates(train[~train["dense"]], new))
    got = {r.segment: r for r in predictions.segmented_regression_run(spark, path).collect()}
    for name, of_train, of_new in (("dense", train["dense"], new["dense"]), ("sparse", ~train["dense"], ~new["dense"]),
                                   ("all", train["dense"] | True, new["dense"] | True)):
        row, some = got[name], new[of_new]
        assert (row.n_train, row.n_scored) == (of_train.sum(), len(some))
        for value, column in ((row.rmse_common, "common"), (row.rmse_segmented, "own")):
            assert value == pytest.approx(((some["rating"] - some[column]) ** 2).mean() ** 0.5, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_predictions_equal_scoring_each_event(spark, folder):
    path = data_dir(folder)
    fit = modelling.regression(modelling.labelled(spark, path))
    ratings, movies, events = feed_events(path, spark)
    expected = predict_pairs(ratings, movies, events, {"intercept": fit.intercept} | fit.coefficients).set_index("event_id")
    got = feed.feed_rating_predictions(spark, path).toPandas().set_index("event_id")
    assert sorted(got.index) == sorted(expected.index)
    expected = expected.loc[got.index]
    assert np.allclose(got["estimate"], expected["prediction"].clip(0.5, 5), atol=1e-6, equal_nan=True)
    assert np.allclose(got["rating"], expected["rating"], equal_nan=True)
    off = (got["rating"] - got["estimate"]).dropna()
    by_day = (off ** 2).groupby(got["event_time"].dt.date).agg(["size", "mean"])
    errors = {r.day: (r.n_rated, r.rmse) for r in feed.feed_prediction_errors(spark, path).collect()}
    assert errors == {day: (n, pytest.approx(mean ** 0.5)) for day, n, mean in by_day.itertuples()}


def test_feed_predictions_do_not_depend_on_batches_or_feed_ratings(spark, tmp_path):
    path = data_dir("odd")
    model, fit = predictions.rating_model(spark, path)
    events = inputs.table(spark, path, "rating_feed").orderBy("arrival_time", "event_id").toPandas()

    def run(name, cuts, rows):
        job = FeedPredictions(spark, str(tmp_path / name), inputs.movies(spark, path), model, fit)
        for i, part in enumerate(np.array_split(np.arange(len(rows)), cuts)):
            batch = spark.createDataFrame(rows.iloc[part], FEED_SCHEMA).withColumn(
                "rating", F.when(~F.isnan("rating"), F.col("rating")))
            job.process(batch, i)
            if i == 1:  # as after a failure
                job.process(batch, i)
        keep = ["event_id", "event_time", "estimate"]
        return sorted(map(str, job.read("predictions").select(keep).collect())), sorted(
            (r.day, r.n_rated, round(r.rmse, 9)) for r in daily_errors(job.read("errors")).collect())

    whole, cut = run("whole", 1, events), run("cut", 4, events)
    assert whole == cut and len(whole[0]) == events["event_id"].nunique()
    assert run("other", 2, events.assign(rating=1.0))[0] == whole[0]


def test_a_rewritten_feed_starts_afresh(spark, tmp_path):
    odd = data_dir("odd")
    for name in ("movies", "ratings", "rating_feed"):
        inputs.table(spark, odd, name).limit(400).toPandas().to_parquet(
            tmp_path / f"{name}.parquet", coerce_timestamps="us")
    before = feed.feed_dedup_append(spark, str(tmp_path)).count()
    inputs.table(spark, odd, "rating_feed").limit(50).toPandas().to_parquet(
        tmp_path / "rating_feed.parquet", coerce_timestamps="us")
    assert feed.feed_dedup_append(spark, str(tmp_path)).count() < before


def test_numbering_follows_the_order(spark):
    rows = spark.range(0, 5_000, 1, 16).select((F.col("id") * 7919 % 5_000).alias("v"))
    got = numbered(rows, [F.desc("v")]).collect()
    assert all(r.position == 4_999 - r.v for r in got) and len(got) == 5_000
    assert numbered(rows.where("v < 0"), [F.desc("v")]).count() == 0


def test_each_user_has_one_row_of_seen_movies_and_own_means(spark):
    rows = spark.createDataFrame([(1, m, 4.0, "X") for m in range(4)] + [(1, 9, 2.0, None), (2, 9, 5.0, "X")],
                                 "user_id long, movie_id long, rating double, genres string")
    model = RatingFeatures(materialize=False).fit(rows)
    got = {r.user_id: (sorted(r.seen), r.own) for r in recommend.users_with_ratings(rows, model).collect()}
    assert got == {1: ([0, 1, 2, 3, 9], {"=X": 4.0}), 2: ([9], {})}


def test_model_is_learned_without_writing_features_of_all_ratings(spark, monkeypatch):
    written = []
    monkeypatch.setattr(modelling, "load_or_build", lambda *args, **kwargs: written.append(args[1]))
    monkeypatch.setattr(predictions, "load_or_build", lambda spark, name, paths, build, tables: (build(), False))
    _, fit = predictions.rating_model(spark, data_dir("sf0.001"))
    assert not written
    monkeypatch.undo()
    expected = modelling.regression(modelling.labelled(spark, data_dir("sf0.001")))
    assert fit.coefficients == pytest.approx(expected.coefficients) and fit.intercept == pytest.approx(expected.intercept)
