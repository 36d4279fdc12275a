"""Predicted ratings of the event feed, and how far they are off each day.

The model is learned beforehand and only read here, so no rating of the feed changes an estimate.
Both tables are plain Parquet partitioned by micro-batch: a batch replayed after a failure
replaces its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.columns import clamp, utc_day_of_timestamp
from reelspark.operators.features import FEATURES, RatingFeatureModel
from reelspark.operators.regression import LinearFit, complete_rows
from reelspark.sources.snapshot import path_exists
from reelspark.streaming.feed import FEED_COLUMNS, new_deliveries


class FeedPredictions:
    """Tables ``predictions`` (each event as first delivered, with its ``estimate``) and ``errors``
    (per batch and day: count and squared error of rated events) under ``location``."""

    def __init__(self, spark: SparkSession, location: str, movies: DataFrame, model: RatingFeatureModel, fit: LinearFit):
        self.spark, self.location = spark, location.rstrip("/")
        self.movies, self.model, self.fit = movies.select("movie_id", "title", "genres"), model, fit

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        stored = None
        if path_exists(self.spark, f"{self.location}/predictions"):
            stored = self.read("predictions").where(F.col("batch") < batch_id)
        events = new_deliveries(batch, stored).join(self.movies, "movie_id", "left")
        known = complete_rows(FEATURES[0], FEATURES[1:])
        predicted = self.model.unseen(events).select(
            *FEED_COLUMNS, F.when(known, clamp(self.fit.prediction())).alias("estimate"))
        self.write("predictions", predicted.sortWithinPartitions("event_id"), batch_id)
        # Read back, so that the model is applied once.
        written = self.spark.read.parquet(f"{self.location}/predictions/batch={batch_id}")
        off = F.col("rating") - F.col("estimate")
        self.write("errors", written.where(off.isNotNull()).groupBy(utc_day_of_timestamp("event_time").alias("day")).agg(
            F.count("*").alias("n_rated"), F.sum(off * off).alias("squared_error")).coalesce(1), batch_id)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.location}/{name}/batch={batch_id}")

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start().awaitTermination()


def daily_errors(errors: DataFrame) -> DataFrame:
    """``day, n_rated, rmse`` over all batches."""
    return errors.groupBy("day").agg(F.sum("n_rated").alias("n_rated"),
                                     F.sqrt(F.sum("squared_error") / F.sum("n_rated")).alias("rmse"))
