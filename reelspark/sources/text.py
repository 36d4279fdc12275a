"""Readers for raw ``::``-separated text files, as the source writes them.

Each file is read line by line with Spark's text source (splittable, so a
large drop is spread over many tasks), tagged with its file and a line id,
and parsed by :mod:`reelspark.sources.lines`.  Rejected lines are available
with their raw text for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.sources.lines import latest_release, parse_movie_lines, parse_rating_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``line_id, source_file, line``.

    ``line_id`` is unique and increases with the file's name and the position in it, however the
    files are split among tasks.  A line takes a byte at least, so the byte at which its split starts
    plus its place in the split never reaches the next split.
    """
    rows = spark.read.text(path).select(
        F.input_file_name().alias("source_file"), F.input_file_block_start().alias("_at"),
        F.monotonically_increasing_id().alias("_place"), F.col("value").alias("line"))
    splits = rows.groupBy("source_file", "_at").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    files = splits.groupBy("source_file").agg((F.max(F.col("_at") + F.col("_n")) + 1).alias("_size"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("source_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    # One row for each split of a file, as Spark's driver holds them anyway.
    places = F.broadcast(splits.join(F.broadcast(starts), "source_file").select(
        "source_file", "_at", (F.col("_start") + F.col("_at") + (F.col("_at") > 0).cast("int") - F.col("_first")).alias("_shift")))
    return rows.join(places, ["source_file", "_at"]).select(
        (F.col("_place") + F.col("_shift")).alias("line_id"), "source_file", "line")


def read_rating_text(spark: SparkSession, path: str, with_rejected: bool = False) -> DataFrame:
    """Typed ratings (``user_id, movie_id, rating, rated_at``) from raw rating files."""
    parsed = parse_rating_lines(read_lines(spark, path))
    if with_rejected:
        return parsed
    return parsed.where("accepted").select("user_id", "movie_id", "rating", "rated_at")


def read_catalogue_text(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue (``movie_id, title, genres``) from raw catalogue files; for an id that
    occurs on several lines the later line wins."""
    return latest_release(parse_movie_lines(read_lines(spark, path))).select(
        "movie_id", "title", "genres")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Persist a prepared table as Parquet."""
    df.write.mode(mode).parquet(path)
