"""Ingest and merge jobs: raw rating and catalogue drops, catalogue and rating upserts.

Written outputs (parsed releases, quarantine tables, the stores of catalogue and
rating drops) live in the session's warehouse folder, keyed by the inputs.  Drops are
merged with the base tables on read, so later changes to those always show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators.merge import (latest_ratings, newest_release, refresh_report, release_diff,
                                       upsert_catalogue, upsert_latest)
from reelspark.operators.profiles import clean_and_rejected
from reelspark.plans import inputs
from reelspark.session import table_path
from reelspark.sources.lines import (latest_release, parse_movie_lines, parse_rating_lines,
                                     rating_file_summary)
from reelspark.sources.snapshot import input_fingerprint, load_or_build, materialize
from reelspark.sources.store import DropTable
from reelspark.sources.tables import table_location


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return inputs.table(spark, data_dir, name)


def rating_catalogue_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its title and genres, written once as the joined table."""
    paths = [table_location(data_dir, "ratings"), table_location(data_dir, "movies")]
    tables, _ = load_or_build(spark, "joined_ratings", paths,
                              lambda: {"joined": inputs.joined(spark, data_dir)}, ["joined"])
    return tables["joined"]


def rating_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating drops into the four-column schema.

    Written once per drop: ``quarantine`` (rejected lines with their raw text and
    file) and ``parsed`` (every line with its outcome, which this query returns).
    Accepted rows are appended to the ratings store.
    """
    def build():
        parsed = materialize(parse_rating_lines(_lines(spark, data_dir, "rating_lines")),
                             "parsed_rating_lines")
        return {
            "parsed": parsed.drop("line", "empty"),
            "quarantine": parsed.where(~F.col("accepted")).select(
                "line_id", "source_file", "line")}

    tables, _ = load_or_build(spark, "rating_lines_ingest",
                              [table_location(data_dir, "rating_lines")], build,
                              ["parsed", "quarantine"])
    _stored_rating_drops(spark, data_dir, tables["parsed"].where("accepted"))
    return tables["parsed"].select("line_id", "source_file", "user_id", "movie_id", "rating",
                                   "rated_at", "accepted")


def accepted_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rating_lines(_lines(spark, data_dir, "rating_lines")).where("accepted")


def _stored_rating_drops(spark: SparkSession, data_dir: str, accepted: DataFrame) -> DataFrame:
    """The ratings store: accepted rows of every drop, this one included."""
    store = DropTable(spark, table_path(spark, "rating_drops", table_location(data_dir, "ratings")))
    return store.add(accepted.select("line_id", "source_file", "user_id", "movie_id", "rating", "rated_at"),
                     input_fingerprint(spark, [table_location(data_dir, "rating_lines")]))


def rating_lines_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating drop file: lines read, accepted, rejected, empty and repeated."""
    return rating_file_summary(parse_rating_lines(_lines(spark, data_dir, "rating_lines")))


def movie_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a catalogue release; the accepted rows (the parsed release) and the rejected
    lines with their raw text are written once per release."""
    def build():
        parsed = materialize(parse_movie_lines(_lines(spark, data_dir, "movie_lines")),
                             "parsed_movie_lines")
        return {
            "parsed": parsed.drop("line"),
            "release": parsed.where("accepted").select(
                "line_id", "source_file", "movie_id", "title", "genres"),
            "quarantine": parsed.where(~F.col("accepted")).select(
                "line_id", "source_file", "line")}

    tables, _ = load_or_build(spark, "movie_lines_ingest",
                              [table_location(data_dir, "movie_lines")], build,
                              ["parsed", "release", "quarantine"])
    return tables["parsed"].select("line_id", "source_file", "movie_id", "title", "genres",
                                   "accepted")


def _release(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_release(parse_movie_lines(_lines(spark, data_dir, "movie_lines")))


def catalogue_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed, unchanged and missing movies of the release against the catalogue."""
    return release_diff(inputs.movies(spark, data_dir), _release(spark, data_dir))


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with all releases merged in, this one included; rerunning it writes nothing."""
    store = DropTable(spark, table_path(spark, "catalogue_releases", table_location(data_dir, "movies")))
    releases = store.add(_release(spark, data_dir),
                         input_fingerprint(spark, [table_location(data_dir, "movie_lines")]))
    return upsert_catalogue(inputs.movies(spark, data_dir), newest_release(releases))


def ratings_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings with the accepted lines of all drops merged in, latest per user and movie."""
    drops = _stored_rating_drops(spark, data_dir, accepted_rating_lines(spark, data_dir))
    return upsert_latest(inputs.ratings(spark, data_dir), drops, "drop", "line_id")


def drop_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the rating files and the catalogue release, and report what changed for each movie."""
    new_ratings = rating_lines_ingest(spark, data_dir).where("accepted")
    movie_lines_ingest(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    return refresh_report(latest_ratings(ratings), ratings_upsert_latest(spark, data_dir),
                          inputs.movies(spark, data_dir), catalogue_upsert(spark, data_dir), new_ratings)


def clean_ratings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings that models and profiles should read, one valid row per user and
    movie, and every other row with its reasons to quarantine."""
    ratings = inputs.ratings(spark, data_dir)

    def build():
        clean, rejected = clean_and_rejected(ratings, inputs.movies(spark, data_dir))
        return {"clean": clean, "quarantine": rejected}

    def verify(tables: dict[str, DataFrame]) -> None:
        split, given = sum(table.count() for table in tables.values()), ratings.count()
        if split != given:
            raise ValueError(f"{given} ratings were split into {split} rows")

    paths = [table_location(data_dir, "ratings"), table_location(data_dir, "movies")]
    tables, _ = load_or_build(spark, "clean_ratings", paths, build, ["clean", "quarantine"], verify=verify)
    return tables["clean"]
