"""Jobs on how the ratings grew over time: audiences of days and periods, and what earlier ratings predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators.audience import daily_audience, rolling_audience
from reelspark.operators.history import error_by_experience
from reelspark.plans import inputs
from reelspark.plans.ingest import clean_ratings_build
from reelspark.sources.snapshot import load_or_build
from reelspark.sources.tables import table_location


def daily_audience_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary of users and movies for each day, written as a table in order of days."""
    tables, _ = load_or_build(
        spark, "daily_audience", [table_location(data_dir, "ratings")],
        lambda: {"daily": daily_audience(inputs.ratings(spark, data_dir)).repartitionByRange("day").sortWithinPartitions("day")},
        ["daily"])
    return tables["daily"]


def rolling_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and rated movies of each day, and of the week and month that end with it."""
    return rolling_audience(daily_audience_build(spark, data_dir))


def cold_start_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error of simple predictions by how many ratings the user had given before."""
    return error_by_experience(clean_ratings_build(spark, data_dir))
