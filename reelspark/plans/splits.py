"""Hold-out splits and the modelling job built on them.

The outer split (seed 1, a stratified tenth, cold-start repair) yields the
development and validation tables; the inner split (seed 2, a tenth of the
featured development table, no repair) yields train and test.  Each is
written once per input as a snapshot and read back, so later stages start
from Parquet scans and a rerun reuses finished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.columns import clamp, release_year
from reelspark.operators.evaluation import leaderboard, score_table
from reelspark.operators.features import FEATURES, RatingFeatures, in_sample_features
from reelspark.operators.joins import RATING_COLUMNS, with_catalogue
from reelspark.operators.regression import fit_linear
from reelspark.operators.split import cold_start_repair, strata_table, stratified_holdout
from reelspark.plans import inputs
from reelspark.sources.snapshot import load_or_build, materialize
from reelspark.sources.tables import table_location

REDUCED = ["movie_mean_rating", "user_mean_rating", "genre_mean_rating", "year"]
SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "title", "genres"]
PARTS = ["development", "validation"]


def _sources(data_dir: str) -> list[str]:
    return [table_location(data_dir, "ratings"), table_location(data_dir, "movies")]


def build_outer_split(ratings: DataFrame, movies: DataFrame, seed: int = 1, fraction: float = 0.1) -> dict[str, DataFrame]:
    """The tables 'development' and 'validation' of the repaired hold-out, with title and genres."""
    # The repair reads the flags several times (users, movies, rows): write them once.  They depend on the
    # ratings alone, so titles are attached last.
    flagged = materialize(stratified_holdout(ratings.select(*RATING_COLUMNS), fraction, seed), "holdout_flags")
    split = cold_start_repair(flagged)
    return {part: with_catalogue(split.where(F.col("part") == part), movies).select(*SPLIT_COLUMNS) for part in PARTS}


def check_no_cold_start(tables: dict[str, DataFrame]) -> None:
    """Raise unless every validation user and movie occurs in development."""
    dev, val = (tables[part] for part in PARTS)
    for key in ["user_id", "movie_id"]:
        missing = val.select(key).distinct().join(dev.select(key).distinct(), key, "left_anti")
        if missing.limit(1).count():
            raise AssertionError(f"validation {key} missing from development")


def outer_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """The written tables of the outer split as one, with ``part``, and whether they were reused."""
    tables, reused = load_or_build(
        spark, "holdout_split", _sources(data_dir),
        lambda: build_outer_split(inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir)),
        PARTS, verify=check_no_cold_start)
    dev, val = (tables[part].withColumn("part", F.lit(part)) for part in PARTS)
    return dev.unionByName(val), reused


def development(spark: SparkSession, data_dir: str) -> DataFrame:
    return outer_split(spark, data_dir)[0].where(F.col("part") == "development").drop("part")


def validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return outer_split(spark, data_dir)[0].where(F.col("part") == "validation").drop("part")


def inner_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured development rows (in-sample features) with ``held`` for the test set."""
    def build():
        # The flags depend on the ratings alone, so the features are made, and written, once.
        rows = in_sample_features(stratified_holdout(development(spark, data_dir), 0.1, seed=2), "first")
        return {"inner": rows.select("user_id", "movie_id", "rating", *FEATURES, "held")}
    # Files for each value of ``held`` would have every task sort its wide rows once more.
    tables, _ = load_or_build(spark, "inner_split", _sources(data_dir), build, ["inner"])
    return tables["inner"]


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile strata of the rating with exact 10% and 20% hold-out quotas."""
    return strata_table(inputs.ratings(spark, data_dir)).select(
        "stratum", "lower", "upper", "n", "quota_10", "quota_20")


def stratified_holdout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed-2 stratified hold-out of a tenth of the ratings, without repair."""
    return stratified_holdout(inputs.ratings(spark, data_dir), 0.1, seed=2).select(
        "user_id", "movie_id", "rating", "rated_at", "held")


def holdout_split_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined row with its part; development and validation are written tables."""
    split, _ = outer_split(spark, data_dir)
    return split.select(*SPLIT_COLUMNS, "part")


def split_snapshot_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, user and movie counts per part of the (built or reused) split snapshot."""
    split, _ = outer_split(spark, data_dir)
    return split.groupBy("part").agg(F.count("*").alias("n_rows"),
                                     F.count_distinct("user_id").alias("n_users"),
                                     F.count_distinct("movie_id").alias("n_movies"))


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inner = inner_split(spark, data_dir)
    return inner.where("NOT held"), inner.where("held AND rating IS NOT NULL")


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling leaderboard on the inner test set."""
    train, test = _train_test(spark, data_dir)
    return leaderboard(train, test)


def _leaky_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_sample_features(validation(spark, data_dir), "first").where(
        F.col("rating").isNotNull())


def _leak_free_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    model = RatingFeatures(with_global_mean=True).fit(development(spark, data_dir))
    # Titles would be shuffled with the rows for each table of means.
    val = validation(spark, data_dir).where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating", "genres", release_year("title").alias("year"))
    return model.transform(val, fallback="row", unseen="global", dense_needs_mean=True)


def validation_score_leaky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation features from its own labels, trained regression unrefitted, clamped."""
    train, _ = _train_test(spark, data_dir)
    fit, _ = fit_linear(train, "rating", FEATURES)
    return score_table(_leaky_validation(spark, data_dir), "rating",
                       {"linear_regression_limited": clamp(fit.prediction())})


def leak_free_validation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation features from development statistics, same regression, clamped."""
    train, _ = _train_test(spark, data_dir)
    fit, _ = fit_linear(train, "rating", FEATURES)
    return score_table(_leak_free_validation(spark, data_dir), "rating",
                       {"linear_regression_limited": clamp(fit.prediction())})


def model_leaderboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling job: test leaderboard, then validation scores and the ablation."""
    train, test = _train_test(spark, data_dir)
    board = leaderboard(train, test).withColumn("stage", F.lit("test"))
    fit, _ = fit_linear(train, "rating", FEATURES)
    reduced, _ = fit_linear(train, "rating", REDUCED)
    leaky = score_table(_leaky_validation(spark, data_dir), "rating", {
        "linear_regression_limited": clamp(fit.prediction()),
        "without_user_genre": reduced.prediction()}).withColumn("stage", F.lit("validation"))
    honest = score_table(_leak_free_validation(spark, data_dir), "rating", {
        "linear_regression_limited": clamp(fit.prediction())}).withColumn(
        "stage", F.lit("validation_leak_free"))
    return board.unionByName(leaky).unionByName(honest).select("stage", "method", "rmse",
                                                              "n_scored")
