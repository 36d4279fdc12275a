"""Features and means built from the clean ratings: one valid rating per user and movie."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators.features import leave_one_out_features
from reelspark.operators.joins import with_catalogue
from reelspark.operators.shrinkage import shrunken_means
from reelspark.plans import inputs
from reelspark.plans.ingest import clean_ratings_build
from reelspark.sources.snapshot import load_or_build
from reelspark.sources.tables import table_location


def _built(spark: SparkSession, data_dir: str, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A table made of the clean ratings with title and genres; written once for the same inputs."""
    paths = [table_location(data_dir, table) for table in ("ratings", "movies")]
    tables, _ = load_or_build(spark, name, paths, lambda: {name: build(with_catalogue(
        clean_ratings_build(spark, data_dir), inputs.movies(spark, data_dir)))}, [name])
    return tables[name]


def unleaked_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features of every clean rating, each from all ratings but its own."""
    return _built(spark, data_dir, "unleaked_features", leave_one_out_features)


def shrunken_means_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratings of movies, users and genre combinations that a few ratings can't distort, and their ranks."""
    titles = inputs.movies(spark, data_dir).select(
        F.lit("movie").alias("grouping"), F.col("movie_id").cast("string").alias("group_value"), "title")
    return _built(spark, data_dir, "shrunken_means", shrunken_means).join(titles, ["grouping", "group_value"], "left").select(
        "grouping", "group_value", "title", "n_ratings", "mean_rating", "shrunken_mean", "rank")
