"""Column expressions used across the jobs; all stay inside Spark's codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release year: four ASCII digits in parentheses, e.g. "Heat (1995)".
YEAR_PATTERN = r"\(([0-9]{4})\)"

# Valid stars: 0.5 to 5 in half steps.
MIN_STARS = 0.5
MAX_STARS = 5.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: str | Column) -> Column:
    """Integer inside the first ``(YYYY)`` of a title; null when there is none."""
    return F.regexp_extract(col(title), YEAR_PATTERN, 1).try_cast("int")


def year_matches(title: str | Column) -> Column:
    """Number of non-overlapping ``(YYYY)`` matches; 0 for a null title."""
    return F.coalesce(F.regexp_count(col(title), F.lit(YEAR_PATTERN)), F.lit(0)).cast("int")


def utc_date(epoch_seconds: str | Column) -> Column:
    """Calendar date (UTC) of epoch seconds, independent of the session time zone."""
    days = F.floor(col(epoch_seconds) / F.lit(86400)).try_cast("int")
    return F.date_from_unix_date(days)


def utc_day_of_timestamp(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def known_user_rows(user_id: str | Column = "user_id") -> Column:
    """The count of rows with a real user: rows whose user id is not 0 (id 0 is a placeholder)."""
    return F.count_if(col(user_id) != F.lit(0))


def is_half_star(rating: str | Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0; false for other values and null for null."""
    r = col(rating)
    doubled = r * F.lit(2.0)
    return (r >= F.lit(MIN_STARS)) & (r <= F.lit(MAX_STARS)) & (doubled == F.floor(doubled))


def clamp(value: str | Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clamp into [low, high], keeping null as null (``greatest`` alone would not)."""
    v = col(value)
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(v, F.lit(low)), F.lit(high)))


def squared_error(label: str | Column, prediction: str | Column) -> Column:
    return F.pow(col(label) - col(prediction), F.lit(2.0))


def rmse(label: str | Column, prediction: str | Column) -> Column:
    """Root mean squared error over rows where both label and prediction are set."""
    return F.sqrt(F.avg(squared_error(label, prediction)))


def n_scored(label: str | Column, prediction: str | Column) -> Column:
    return F.count_if(col(label).isNotNull() & col(prediction).isNotNull())
