"""Joins: attaching the catalogue and joining per-key statistics back to rows.

Rating logs are heavily skewed (one movie may hold a large share of all
rows), so the join-back of per-key statistics never relies on a single task
per key.  The heaviest keys -- at most ``HOT_KEYS`` of them, a bound that does
not grow with the data -- are joined by broadcast; every other row goes
through a shuffle join in which rows of hot keys are spread by a row hash and
find no partner.  Partial aggregation has already made the statistics table
one row per key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 10_000
#: Tables of up to this many rows are sent to all tasks as a whole.  They hold a few numbers for each key, so
#: this is at most about 100 MB.
WHOLE_ROWS = 500_000
#: Rows for a task that sorts them; so many fit in its memory, whatever the size of the table.
TASK_ROWS = 500_000

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
JOINED_COLUMNS = RATING_COLUMNS + ["title", "genres"]


def shuffled(rows: DataFrame, n_rows: int | None, *keys: str) -> DataFrame:
    """Rows dealt to tasks by ``keys``, in at least one part for each ``TASK_ROWS`` of the ``n_rows``.

    Spark merges small partitions by their compressed size.  Sorted as whole rows these can outgrow the
    memory of a task and are then written to disk once more.
    """
    tasks = math.ceil((n_rows or 0) / TASK_ROWS)
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(*keys)


def with_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with the title and genres of its movie (null when unmatched).

    ``movie_id`` is unique in the catalogue, so the row count is unchanged.
    Spark broadcasts the catalogue when its measured size is under the
    broadcast threshold and otherwise plans a sort-merge join, whose skewed
    partitions (a hot movie) AQE splits.
    """
    catalogue = movies.select("movie_id", "title", "genres")
    return ratings.join(catalogue, on="movie_id", how="left").select(
        *[c for c in ratings.columns], "title", "genres")


def _key_condition(left: DataFrame, right_names: dict[str, str], keys: Sequence[str],
                   right: DataFrame, null_safe: bool) -> Column:
    cond = None
    for k in keys:
        term = (left[k].eqNullSafe(right[right_names[k]]) if null_safe
                else left[k] == right[right_names[k]])
        cond = term if cond is None else cond & term
    return cond


def join_by_key(rows: DataFrame, table: DataFrame, keys: Sequence[str],
                weight: str | None = None, hot_keys: int = HOT_KEYS,
                null_safe: bool = True, table_rows: int | None = None) -> DataFrame:
    """Left join ``rows`` to ``table`` (one row per key) on ``keys``, null-safe.

    When the caller knows ``table_rows`` and it is at most ``WHOLE_ROWS``, the
    whole table is broadcast (its size is proven) and rows are not shuffled.
    Otherwise, with ``weight`` (a column of ``table`` that counts the rows of
    each key), the ``hot_keys`` heaviest keys are broadcast and joined without
    a shuffle, and the remaining rows are shuffle-joined with hot rows salted
    so that no key lands in one task.  Without either, Spark and AQE choose.
    """
    keys = list(keys)
    values = [c for c in table.columns if c not in keys]
    key_alias = {k: f"_key_{k}" for k in keys}

    if table_rows is not None and table_rows <= WHOLE_ROWS:
        right = F.broadcast(table.select(*[F.col(k).alias(key_alias[k]) for k in keys], *values))
        joined = rows.join(right, _key_condition(rows, key_alias, keys, right, null_safe), "left")
        return joined.drop(*key_alias.values())

    if weight is None:
        right = table.select(*[F.col(k).alias(key_alias[k]) for k in keys], *values)
        joined = rows.join(right, _key_condition(rows, key_alias, keys, right, null_safe), "left")
        return joined.drop(*key_alias.values())

    hot_alias = {k: f"_hotkey_{k}" for k in keys}
    hot = (table.orderBy(F.desc(weight)).limit(hot_keys)
           .select(*[F.col(k).alias(hot_alias[k]) for k in keys],
                   *[F.col(v).alias(f"_hot_{v}") for v in values],
                   F.lit(True).alias("_is_hot")))
    tagged = rows.join(F.broadcast(hot), _key_condition(rows, hot_alias, keys, hot, null_safe),
                       "left").drop(*hot_alias.values())
    spread = F.when(F.col("_is_hot"), F.xxhash64(*[F.col(c) for c in rows.columns])).otherwise(
        F.lit(0).cast("long"))
    tagged = tagged.withColumn("_salt", spread)

    cold = table.select(*[F.col(k).alias(key_alias[k]) for k in keys], *values,
                        F.lit(0).cast("long").alias("_cold_salt"))
    cond = _key_condition(tagged, key_alias, keys, cold, null_safe) & (
        tagged["_salt"] == cold["_cold_salt"])
    joined = tagged.join(cold, cond, "left")
    out = [F.col(c) for c in rows.columns] + [
        F.when(F.col("_is_hot"), F.col(f"_hot_{v}")).otherwise(F.col(v)).alias(v) for v in values]
    return joined.select(*out)
