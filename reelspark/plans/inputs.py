"""Loading the inputs every plan starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators.joins import with_catalogue
from reelspark.operators.profiles import with_release_year
from reelspark.sources.tables import read_movies, read_ratings, read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ratings(spark, data_dir)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_movies(spark, data_dir)


def joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings left-joined to the catalogue: every rating row plus title and genres."""
    return with_catalogue(ratings(spark, data_dir), movies(spark, data_dir))


def joined_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`joined`, plus the release year, parsed once per catalogue movie."""
    catalogue = with_release_year(movies(spark, data_dir))
    return ratings(spark, data_dir).join(
        catalogue.select("movie_id", "title", "genres", "year"), "movie_id", "left")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
