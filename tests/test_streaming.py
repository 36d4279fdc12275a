"""Feed jobs give the same result however the stream is cut and restarted."""

import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelspark.operators.ranking import top_with_ties
from reelspark.sources.tables import FEED_SCHEMA
from reelspark.streaming import feed as S
from tests.support import data_dir, duckdb_frame, rows_of, spark_rows, assert_same_rows

FIRST_DELIVERY = """SELECT * FROM rating_feed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1"""


def _land(spark, folder, pieces, target):
    """Write the feed in arrival order as ``pieces`` files, one per trigger."""
    feed = spark.read.parquet(os.path.join(data_dir(folder), "rating_feed.parquet"))
    ordered = feed.withColumn("_piece", F.ntile(pieces).over(
        Window.orderBy("arrival_time", "event_id")))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(target, f"part-{i:03d}")
        ordered.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        paths.append(os.path.join(path, files[0]))
    return paths


def test_dedup_survives_batches_and_restart(spark, tmp_path):
    folder = "odd"
    landing, stream_dir = str(tmp_path / "landing"), tmp_path / "stream"
    os.makedirs(stream_dir)
    files = _land(spark, folder, 5, landing)
    movies = spark.read.parquet(os.path.join(data_dir(folder), "movies.parquet"))
    job = S.FeedIngest(spark, str(tmp_path / "tables"), movies)
    ck = str(tmp_path / "ck")
    # First run sees three files, one per trigger; the second resumes with the rest.
    for i, f in enumerate(files[:3]):
        os.link(f, stream_dir / f"feed-{i:03d}.parquet")
    job.run(S.read_feed_stream(spark, str(stream_dir), "feed-*.parquet", 1), ck)
    for i, f in enumerate(files[3:], start=3):
        os.link(f, stream_dir / f"feed-{i:03d}.parquet")
    job.run(S.read_feed_stream(spark, str(stream_dir), "feed-*.parquet", 1), ck)
    events = job.table("events").select(*S.FEED_COLUMNS)
    expected = duckdb_frame(FIRST_DELIVERY, data_dir(folder))
    cols = S.FEED_COLUMNS
    assert_same_rows(spark_rows(events, cols), rows_of(expected, cols), cols)
    # Replaying a batch replaces its output instead of adding to it.
    batch = spark.read.parquet(files[3])
    job.process(batch, 3)
    assert job.table("events").count() == len(expected)
    stats = S.movie_running_stats(job.table("movie_partials"))
    assert stats.agg(F.sum("n_events")).first()[0] == len(expected)
    # Compaction folds the batches into bases; every table reads the same afterwards.
    ratings = spark.read.parquet(os.path.join(data_dir(folder), "ratings.parquet"))

    def results():
        return [sorted(map(tuple, df.collect()), key=str) for df in (
            job.table("events"), job.quarantined(), job.table("closed_days"), S.merge_events(ratings, job.table("events")),
            S.user_running_activity(job.table("user_partials"), job.table("user_movies")).drop("mean_rating"),
            S.window_finality(job.table("day_partials"), job.table("arrivals")))]

    before = results()
    job.compact()
    assert job.batches_since_compaction() == 0
    assert results() == before
    # Each closed day is announced once, with the events that were in time.
    final = [(r.window_start, r.n_events) for r in
             S.window_finality(job.table("day_partials"), job.table("arrivals")).where("is_final AND n_events > 0").collect()]
    assert sorted(final) == sorted((r.window_start, r.n_events) for r in job.table("closed_days").collect())


def event(event_id, rating, arrival, movie=1, user=1, day=1):
    return event_id, user, movie, rating, datetime(2009, 1, day), datetime(2009, 1, day, arrival)


def test_merge_is_exact_across_batches_and_compaction(spark, tmp_path):
    movies = spark.createDataFrame([(1, "One", None)], "movie_id long, title string, genres string")
    ratings = spark.createDataFrame([], "user_id long, movie_id long, rating double, rated_at long")
    job = S.FeedIngest(spark, str(tmp_path), movies)
    # The second delivery of event 1 differs; events 8 and 5 tie on time.
    batches = [[event(1, None, 1), event(8, 5.0, 1, user=2)], [event(1, 4.0, 2), event(5, 1.0, 2, user=2)], []]
    for i, rows in enumerate(batches):
        job.process(spark.createDataFrame(rows, FEED_SCHEMA), i)
        job.compact()
    assert [(r.user_id, r.rating) for r in S.merge_events(ratings, job.table("events")).collect()] == [(2, 5.0)]


def test_catalogue_changes_reach_titles_and_quarantine(spark, tmp_path):
    none = spark.createDataFrame([], "movie_id long, title string, genres string")
    movies = spark.createDataFrame([(1, "One", None)], none.schema)
    events = [event(1, 4.0, 1), event(2, 3.0, 1, movie=2), event(3, None, 1)]
    S.FeedIngest(spark, str(tmp_path), none).process(spark.createDataFrame(events, FEED_SCHEMA), 0)
    job = S.FeedIngest(spark, str(tmp_path), none)
    assert sorted(r.reason for r in job.quarantined().collect()) == ["null_rating", "unknown_movie", "unknown_movie"]
    assert job.valid().count() == 0
    job = S.FeedIngest(spark, str(tmp_path), movies)
    assert sorted(r.event_id for r in job.quarantined().collect()) == [2, 3]
    assert [(r.event_id, r.rating) for r in job.valid().collect()] == [(1, 4.0)]
    assert [r.title for r in S.top_titles(job.table("movie_partials"), movies).collect() if r.title] == ["One"]


def test_top_with_ties_keeps_boundary(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), (None, 3), ("e", 1)],
                                   "title string, n_events long")
    got = {r.title: r.rank for r in top_with_ties(counts, "n_events", 2, "rank").collect()}
    assert got == {"a": 1, "b": 2, "c": 2}
