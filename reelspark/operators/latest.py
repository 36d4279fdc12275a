"""Hides the latest rating of each active user, to test predictions on what came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Users with fewer ratings keep them all.
ACTIVE_ROWS = 5


def hide_latest(ratings: DataFrame, active_rows: int = ACTIVE_ROWS) -> DataFrame:
    """Add ``hidden``: whether a row is the latest of a user with ``active_rows`` rows or more.

    ``ratings`` has one row for each user and movie.  Of ratings given in the same second, that of the
    larger ``movie_id`` is the latest.
    """
    user = Window.partitionBy("user_id")
    latest = user.orderBy(F.desc("rated_at"), F.desc("movie_id"))
    return ratings.withColumn("hidden", (F.row_number().over(latest) == 1) & (F.count("*").over(user) >= active_rows))
