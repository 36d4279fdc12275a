"""Distinct users and movies over any run of days, from one small summary per day.

A day's summary holds a HyperLogLog sketch of its users and one of its movies.  Sketches of
several days merge into that of all of them, so a period never needs its ratings again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.columns import utc_date
from reelspark.operators.profiles import SPAN_END, SPAN_START

#: Binary logarithm of a sketch's registers: a standard error of 0.8%, and 16 KB at most.
SKETCH_BITS = 14
#: Lengths of the windows that end with each day.
WINDOWS = (1, 7, 30)


def daily_audience(ratings: DataFrame) -> DataFrame:
    """``day, users, movies``: sketches of who rated and what was rated on each UTC day of the rating span.

    Days without ratings have no row.  Repeated ratings change nothing.
    """
    valid = ratings.where((F.col("rated_at") >= SPAN_START) & (F.col("rated_at") < SPAN_END))
    return valid.groupBy(utc_date("rated_at").alias("day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"), F.hll_sketch_agg("movie_id", SKETCH_BITS).alias("movies"))


def merged(sketches: str) -> Column:
    """The number of distinct values in all sketches of a group together; 0 without any."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("long")


def audience_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``n_users, n_movies`` of the days from ``first`` to ``last``, in one row."""
    return daily.where(F.col("day").between(F.lit(first), F.lit(last))).agg(
        merged("users").alias("n_users"), merged("movies").alias("n_movies"))


def rolling_audience(daily: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """``day, window_days, n_users, n_movies`` for each day from the first to the last and each window that ends with it.

    A summary is merged into all windows that it belongs to.  Tasks that hold neighbouring days merge
    them before the shuffle.
    """
    lengths = F.explode(F.array(*[F.lit(n) for n in windows])).alias("window_days")
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day")).select("day", lengths)
    ends = F.explode(F.sequence("day", F.date_add("day", F.col("window_days") - 1))).alias("day")
    counts = (daily.select("day", "users", "movies", lengths).select(ends, "window_days", "users", "movies")
              .groupBy("day", "window_days").agg(merged("users").alias("n_users"), merged("movies").alias("n_movies")))
    return every.join(counts, ["day", "window_days"], "left").fillna(0, ["n_users", "n_movies"])
