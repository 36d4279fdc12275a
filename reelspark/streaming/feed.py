"""Streaming jobs over the rating event feed.

The feed delivers rating events in arrival order; about one in a hundred is
delivered twice, the copy arriving later.  :class:`FeedIngest` runs as
``foreachBatch`` and keeps, for each event id, the delivery with the earliest
arrival time: within a micro-batch by aggregation, across batches by a join
against the stored ids.  Every table it writes has one folder for each batch, so
a batch replayed after a failure replaces its own output, and the checkpoint
makes restarts resume.

* ``events`` holds the first deliveries; merging them into the ratings is a
  matter of reading both (:func:`merge_events`).
* ``valid`` and ``quarantine`` split them, with the first failing reason.
* The tables in ``PARTIALS`` hold aggregates of each batch (counts, sums, minima,
  maxima, and the distinct pairs behind distinct counts); the current value is
  their sum over batches.
* ``closed_days`` gets each event day once, when no more of its events can arrive.

Titles are looked up when a result is read, so changes to the catalogue show.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.columns import is_half_star, utc_day_of_timestamp
from reelspark.operators.joins import join_by_key
from reelspark.operators.merge import upsert_latest
from reelspark.operators.ranking import top_with_ties
from reelspark.sources.store import BatchTable
from reelspark.sources.tables import FEED_SCHEMA

FEED_COLUMNS = ["event_id", "user_id", "movie_id", "rating", "event_time", "arrival_time"]
ROWS_PER_FILE = 1_000_000
#: An event day closes this long after its end; what arrives later is too late for it.
LATENESS = "3 days"


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "rating_feed*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files with the explicit event schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def earliest_delivery(events: DataFrame) -> DataFrame:
    """One row per event id: the delivery with the earliest arrival time."""
    first = F.min_by(F.struct(*FEED_COLUMNS), F.struct("arrival_time", "rating", "movie_id"))
    return events.groupBy("event_id").agg(first.alias("_e")).select("_e.*")


def new_deliveries(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The earliest delivery of each event in a batch that is not among the stored ones."""
    first = earliest_delivery(batch)
    low, high = batch.agg(F.min("event_id"), F.max("event_id")).first()
    if stored is None or low is None:
        return first
    # Event ids grow with time and files are sorted by them, so few row groups are read.
    return first.join(stored.where(F.col("event_id").between(low, high)).select("event_id"), "event_id", "left_anti")


def quarantine_reason(movie_known: str = "_known") -> F.Column:
    """First failing check: null rating, rating off the half-star scale, unknown movie."""
    r = F.col("rating")
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when(~is_half_star(r), F.lit("rating_out_of_range"))
            .when(~F.col(movie_known), F.lit("unknown_movie")))


def final_at() -> F.Column:
    """When the event day that starts at ``window_start`` closes."""
    return F.col("window_start") + F.expr(f"INTERVAL 1 day + INTERVAL {LATENESS}")


class FeedIngest:
    """Exact dedup of the feed, quarantine, running aggregates and closed days, as tables
    under ``location``."""

    def __init__(self, spark: SparkSession, location: str, movies: DataFrame):
        self.movies = movies
        self.tables = {name: BatchTable(spark, f"{location.rstrip('/')}/{name}")
                       for name in ["events", "valid", "quarantine", "closed_days", *PARTIALS]}

    def table(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def quarantined(self) -> DataFrame:
        """Failing events; those of unknown movies leave once the catalogue has the movie."""
        held, unknown = self.table("quarantine"), F.col("reason") == "unknown_movie"
        return held.where(~unknown).unionByName(
            held.where(unknown).join(self.movies, "movie_id", "left_anti"))

    def valid(self) -> DataFrame:
        """All events that are not quarantined: those that passed, and those whose movie has come since."""
        released = self.table("quarantine").where("reason = 'unknown_movie'").join(self.movies, "movie_id", "left_semi")
        return self.table("valid").select(*FEED_COLUMNS).unionByName(
            self.table("events").join(released.select("event_id"), "event_id", "left_semi").select(*FEED_COLUMNS))

    def batches_since_compaction(self) -> int:
        return len(self.tables["events"].batches())

    def compact(self) -> None:
        """Fold all batches into one base for each table; results stay the same."""
        for name, table in self.tables.items():
            table.compact(MERGES.get(name, lambda rows: rows))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Adaptive execution does not size shuffles inside a micro-batch.
        files = max(1, math.ceil(batch.count() / ROWS_PER_FILE))
        first = new_deliveries(batch, self.tables["events"].read(before=batch_id))
        first = first.persist()

        def write(name: str, rows: DataFrame) -> None:
            self.tables[name].write(rows, batch_id)

        write("events", first.repartitionByRange(files, "event_id").sortWithinPartitions("event_id"))
        known = (first.groupBy("movie_id").agg(F.count("*").alias("_n"))
                 .join(self.movies.select("movie_id", F.lit(True).alias("_found")), "movie_id", "left")
                 .select("movie_id", "_n", F.col("_found").isNotNull().alias("_known")))
        checked = (join_by_key(first, known, ["movie_id"], weight="_n")
                   .withColumn("reason", quarantine_reason()).persist())
        write("quarantine", checked.where("reason IS NOT NULL").select("event_id", "movie_id", "reason")
              .coalesce(files))
        write("valid", checked.where("reason IS NULL").select(*FEED_COLUMNS).coalesce(files))
        for name, part in batch_partials(batch, first).items():
            write(name, part.coalesce(files))
        write("closed_days", self.closing_days(batch_id))
        for df in (checked, first, batch):
            df.unpersist()

    def closing_days(self, batch_id: int) -> DataFrame:
        """The days that close with a batch, counting the events that arrived in time."""
        def latest(before: int):
            read = self.tables["arrivals"].read(before=before)
            return None if read is None else read.agg(F.max("last_arrival")).first()[0]

        earlier, now = latest(batch_id), latest(batch_id + 1)
        days = daily_windows(*(self.tables[name].read(before=batch_id + 1).where("in_time")
                               for name in ("day_partials", "day_users")))
        closed = final_at() <= F.lit(now)
        return days.where(closed if earlier is None else closed & (final_at() > F.lit(earlier))).coalesce(1)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


PARTIALS = ["movie_partials", "user_partials", "user_movies", "day_partials", "day_users",
            "late_partials", "arrivals"]


def batch_partials(batch: DataFrame, first: DataFrame, late_seconds: int = 3600) -> dict[str, DataFrame]:
    """Mergeable aggregates of a batch's first deliveries, and its latest arrival."""
    rating_sums = [F.count("*").alias("n_events"), F.count("rating").alias("n_rated"),
                   F.sum("rating").alias("sum_rating")]
    by_day = (first.withColumn("window_start", F.window("event_time", "1 day").start)
              .withColumn("in_time", F.col("arrival_time") < final_at()))
    delay = F.col("arrival_time").cast("long") - F.col("event_time").cast("long")
    return {
        "movie_partials": first.groupBy("movie_id").agg(
            *rating_sums, F.max("event_time").alias("last_event_time")),
        "user_partials": first.groupBy("user_id").agg(
            *rating_sums, F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time")),
        "user_movies": first.select("user_id", "movie_id").distinct(),
        "day_partials": by_day.groupBy("window_start", "in_time").agg(*rating_sums),
        "day_users": by_day.select("window_start", "in_time", "user_id").distinct(),
        "late_partials": first.groupBy(utc_day_of_timestamp("arrival_time").alias("arrival_day"))
        .agg(F.count("*").alias("n_events"), F.count_if(delay > F.lit(late_seconds)).alias("n_late"),
             F.max(delay).alias("max_delay_seconds")),
        "arrivals": batch.agg(F.max("arrival_time").alias("last_arrival")),
    }


def _sum_merge(keys: list[str], sums: list[str], mins: tuple = (), maxes: tuple = ()):
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums],
                                     *[F.min(c).alias(c) for c in mins],
                                     *[F.max(c).alias(c) for c in maxes])
    return merge


#: How tables are merged when batches are compacted; the others are kept as they are.
MERGES = {
    "events": lambda df: df.repartitionByRange("event_id").sortWithinPartitions("event_id"),
    "movie_partials": _sum_merge(["movie_id"], ["n_events", "n_rated", "sum_rating"],
                                 maxes=("last_event_time",)),
    "user_partials": _sum_merge(["user_id"], ["n_events", "n_rated", "sum_rating"],
                                mins=("first_event_time",), maxes=("last_event_time",)),
    "user_movies": lambda df: df.distinct(),
    "day_partials": _sum_merge(["window_start", "in_time"], ["n_events", "n_rated", "sum_rating"]),
    "day_users": lambda df: df.distinct(),
    "late_partials": _sum_merge(["arrival_day"], ["n_events", "n_late"],
                                maxes=("max_delay_seconds",)),
    "arrivals": lambda df: df.agg(F.max("last_arrival").alias("last_arrival")),
}


def _mean(n_rated: str = "n_rated", total: str = "sum_rating") -> F.Column:
    return F.when(F.col(n_rated) > 0, F.col(total) / F.col(n_rated))


def movie_running_stats(movie_partials: DataFrame) -> DataFrame:
    """Per movie: events, rated events, mean rating, latest event time."""
    return movie_partials.groupBy("movie_id").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_rated").alias("n_rated"),
        F.sum("sum_rating").alias("sum_rating"), F.max("last_event_time").alias("last_event_time")
    ).select("movie_id", "n_events", "n_rated", _mean().alias("mean_rating"), "last_event_time")


def user_running_activity(user_partials: DataFrame, user_movies: DataFrame) -> DataFrame:
    """Per user: events, distinct movies, mean rating, first and last event time."""
    movies = user_movies.groupBy("user_id").agg(F.count_distinct("movie_id").alias("n_movies"))
    totals = user_partials.groupBy("user_id").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_rated").alias("n_rated"),
        F.sum("sum_rating").alias("sum_rating"), F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"))
    return totals.join(movies, "user_id", "left").select(
        "user_id", "n_events", "n_movies", _mean().alias("mean_rating"), "first_event_time",
        "last_event_time")


def daily_windows(day_partials: DataFrame, day_users: DataFrame) -> DataFrame:
    """Per UTC day of event time: events, distinct users, mean rating."""
    users = day_users.groupBy("window_start").agg(F.count_distinct("user_id").alias("n_users"))
    totals = day_partials.groupBy("window_start").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_rated").alias("n_rated"),
        F.sum("sum_rating").alias("sum_rating"))
    return totals.join(users, "window_start", "left").select(
        "window_start", "n_events", "n_users", _mean().alias("mean_rating"))


def late_arrivals(late_partials: DataFrame) -> DataFrame:
    """Per UTC arrival day: events, events over the lateness limit, worst delay."""
    return late_partials.groupBy("arrival_day").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_late").alias("n_late"),
        F.max("max_delay_seconds").alias("max_delay_seconds"))


def window_finality(day_partials: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per event day: when it closes, whether it has, and its events in time and too late."""
    def events(in_time: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(in_time, F.col("n_events"))), F.lit(0))

    latest = F.lit(arrivals.agg(F.max("last_arrival")).first()[0])
    return day_partials.groupBy("window_start").agg(
        events(F.col("in_time")).alias("n_events"), events(~F.col("in_time")).alias("n_too_late")
    ).select("window_start", final_at().alias("final_at"),
             F.coalesce(final_at() <= latest, F.lit(False)).alias("is_final"), "n_events", "n_too_late")


def top_titles(movie_partials: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Titles with fewer than ``n`` titles counted strictly higher; ties kept."""
    per_movie = movie_partials.groupBy("movie_id").agg(F.sum("n_events").alias("n_events"))
    counts = (per_movie.join(movies.select("movie_id", "title"), "movie_id", "left")
              .groupBy("title").agg(F.sum("n_events").alias("n_events")))
    return top_with_ties(counts, "n_events", n, "rank")


def merge_events(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Latest rating per user and movie over the ratings and the valid ones among first deliveries."""
    rated = events.where(is_half_star("rating")).withColumn("rated_at", F.col("event_time").cast("long"))
    return upsert_latest(ratings, rated, "event_id")
