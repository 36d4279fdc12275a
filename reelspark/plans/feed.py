"""Queries over the rating event feed, each run as a resumable streaming job.

Every job keeps its checkpoint and output tables in the warehouse under a
location keyed by its inputs, so running a query again resumes from the
checkpoint (and, with no new files, returns the same result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.plans import inputs
from reelspark.plans.predictions import rating_model
from reelspark.session import table_path
from reelspark.sources.snapshot import input_fingerprint, is_folder
from reelspark.sources.tables import table_location
from reelspark.streaming import feed as S
from reelspark.streaming.predictions import FeedPredictions, daily_errors

#: Batches after which the tables of the feed are compacted; results do not depend on it.
COMPACT_AFTER = 32


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as a stream, whether the table is one file or a folder of part files."""
    location = table_location(data_dir, "rating_feed")
    if is_folder(spark, location):
        return S.read_feed_stream(spark, location, "*.parquet")
    return S.read_feed_stream(spark, data_dir, "rating_feed.parquet")


def _home(spark: SparkSession, data_dir: str, name: str, *others: str) -> str:
    """Where a job on the feed keeps its tables and progress.

    New files may be added to a folder at any time.  A feed of one file starts afresh when the file changes.
    """
    location = table_location(data_dir, "rating_feed")
    home = table_path(spark, name, location, *others)
    return home if is_folder(spark, location) else f"{home}-{input_fingerprint(spark, [location])}"


def feed_ingest(spark: SparkSession, data_dir: str) -> S.FeedIngest:
    """Run the feed job, or resume it where it stopped; returns its tables."""
    home = _home(spark, data_dir, "feed", table_location(data_dir, "movies"))
    job = S.FeedIngest(spark, f"{home}/tables", inputs.movies(spark, data_dir))
    job.run(_feed_stream(spark, data_dir), f"{home}/checkpoint")
    if job.batches_since_compaction() >= COMPACT_AFTER:
        job.compact()
    return job


def feed_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once, as first delivered, appended by a restartable stream."""
    return feed_ingest(spark, data_dir).table("events").select(*S.FEED_COLUMNS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events failing validation, with the first failing reason."""
    return feed_ingest(spark, data_dir).quarantined().select("event_id", "reason")


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: events, events over an hour late, worst delay in seconds."""
    return S.late_arrivals(feed_ingest(spark, data_dir).table("late_partials"))


def feed_movie_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-movie event count, rated count, mean rating and latest event time."""
    return S.movie_running_stats(feed_ingest(spark, data_dir).table("movie_partials"))


def feed_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user events, distinct movies, mean rating and active span."""
    job = feed_ingest(spark, data_dir)
    return S.user_running_activity(job.table("user_partials"), job.table("user_movies"))


def feed_daily_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: events, distinct users and mean rating, late events included."""
    job = feed_ingest(spark, data_dir)
    return S.daily_windows(job.table("day_partials"), job.table("day_users"))


def feed_window_finality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: when it closes, whether it has, and its events in time and too late."""
    job = feed_ingest(spark, data_dir)
    return S.window_finality(job.table("day_partials"), job.table("arrivals"))


def feed_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top-10 titles of the feed by event count, ties kept."""
    job = feed_ingest(spark, data_dir)
    return S.top_titles(job.table("movie_partials"), job.movies).select("title", "n_events", "rank")


def feed_merge_into_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings table with valid feed events upserted, latest per user and movie."""
    return S.merge_events(inputs.ratings(spark, data_dir), feed_ingest(spark, data_dir).table("events"))


def feed_predictions(spark: SparkSession, data_dir: str) -> FeedPredictions:
    """Run or resume the prediction job.  Other ratings or movies give another model, which starts afresh."""
    model, fit = rating_model(spark, data_dir)
    learned = input_fingerprint(spark, [table_location(data_dir, name) for name in ("ratings", "movies")])
    home = f"{_home(spark, data_dir, 'feed_predictions')}-{learned}"
    job = FeedPredictions(spark, f"{home}/tables", inputs.movies(spark, data_dir), model, fit)
    job.run(_feed_stream(spark, data_dir), f"{home}/checkpoint")
    return job


def feed_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once, with the rating that the saved model predicts for it."""
    return feed_predictions(spark, data_dir).read("predictions").select(
        "event_id", "user_id", "movie_id", "event_time", "rating", "estimate")


def feed_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: predicted events that have a rating, and the root mean squared error."""
    return daily_errors(feed_predictions(spark, data_dir).read("errors"))
