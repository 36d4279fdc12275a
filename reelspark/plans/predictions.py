"""What the chosen regression predicts: recommendations and ratings it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.columns import clamp, rmse
from reelspark.operators.features import FEATURES, RatingFeatureModel, RatingFeatures, in_sample_features, user_stats
from reelspark.operators.recommend import top_unseen
from reelspark.operators.regression import LinearFit, complete_rows, fit_by_group
from reelspark.plans import inputs
from reelspark.plans.modelling import regression
from reelspark.sources.snapshot import load_or_build
from reelspark.sources.tables import table_location
from reelspark.streaming.feed import earliest_delivery

STATISTICS = ["movie_stats", "genre_stats", "cell_stats"]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with their features.  A fit reads them once, so they are not written."""
    return in_sample_features(inputs.joined(spark, data_dir), counts=True).where("rating IS NOT NULL")


def rating_model(spark: SparkSession, data_dir: str) -> tuple[RatingFeatureModel, LinearFit]:
    """The means behind the features and the regression on them, learned from the ratings once and
    saved; a later call loads them."""
    def build() -> dict[str, DataFrame]:
        model = RatingFeatures(with_global_mean=True, write_cells=False).fit(inputs.joined(spark, data_dir))
        fit = regression(training_rows(spark, data_dir))
        terms = [("global_mean", model.global_mean), ("intercept", fit.intercept), *fit.coefficients.items()]
        return {name: getattr(model, name) for name in STATISTICS} | {
            "terms": spark.createDataFrame(terms, "term string, value double")}

    paths = [table_location(data_dir, name) for name in ("ratings", "movies")]
    tables, _ = load_or_build(spark, "rating_model", paths, build, [*STATISTICS, "terms"])
    terms = {r["term"]: r["value"] for r in tables["terms"].collect()}
    stats = {name: tables[name] for name in STATISTICS} | {"user_stats": user_stats(tables["cell_stats"])}
    sizes = {name.removesuffix("_stats"): table.count() for name, table in stats.items()}
    model = RatingFeatureModel(**stats, min_cell_rows=RatingFeatures().min_cell_rows, global_mean=terms["global_mean"], sizes=sizes)
    return model, LinearFit(FEATURES, terms["intercept"], {f: terms[f] for f in FEATURES})


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies each user has not rated and is predicted to rate highest; written as a table."""
    def build() -> dict[str, DataFrame]:
        model, fit = rating_model(spark, data_dir)
        return {"recommendations": top_unseen(
            inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir), model, fit)}

    paths = [table_location(data_dir, name) for name in ("ratings", "movies")]
    tables, _ = load_or_build(spark, "recommendations", paths, build, ["recommendations"])
    return tables["recommendations"]


def segmented_regression_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether separate regressions for users with few and with many ratings in a genre predict the
    feed's ratings better than one for all.

    A row is ``dense`` if its user has enough ratings in its genres for a mean of their own, else
    ``sparse``; ``all`` has both.  All three fits come from one pass over the ratings.
    """
    model, _ = rating_model(spark, data_dir)
    segment = F.when(F.col("cell_rows") >= model.min_cell_rows, "dense").otherwise("sparse").alias("segment")
    fits = fit_by_group(training_rows(spark, data_dir).select("rating", *FEATURES, segment), "rating", FEATURES, "segment")
    common = fits[None]
    events = earliest_delivery(inputs.table(spark, data_dir, "rating_feed")).join(
        inputs.movies(spark, data_dir), "movie_id", "left")
    own = clamp(common.prediction())
    for name, fit in fits.items():
        if name is not None and fit.n_rows:
            own = F.when(F.col("segment") == name, clamp(fit.prediction())).otherwise(own)
    new = model.unseen(events, counts=True).select("rating", *FEATURES, segment).where(
        complete_rows("rating", FEATURES))
    scores = {row["segment"]: row for row in new.rollup("segment").agg(
        F.count("*").alias("n"), rmse("rating", clamp(common.prediction())).alias("common"),
        rmse("rating", own).alias("segmented")).collect()}
    rows = []
    for name, key in (("sparse", "sparse"), ("dense", "dense"), ("all", None)):
        n, with_common, with_own = scores[key][1:] if key in scores else (0, None, None)
        rows.append((name, fits[key].n_rows if key in fits else 0, n, with_common, with_own))
    return spark.createDataFrame(rows, "segment string, n_train long, n_scored long, rmse_common double, "
                                       "rmse_segmented double")
