"""Global ranks without a single-partition window over the data.

A window ordered over a whole table runs in one task.  Ranks only depend on
how many rows hold each distinct value, so we count rows per distinct value
(partial aggregation), accumulate those counts over the distinct values --
a table bounded by the number of distinct values, e.g. at most about
sqrt(2N) distinct counts among N rows -- and join the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.joins import join_by_key
from reelspark.sources.snapshot import materialize


def value_counts(df: DataFrame, value: str) -> DataFrame:
    """Per distinct non-null value: rows holding it, rows below, rows above, and all rows.

    Columns: ``value, n_equal, n_below, n_above, n_total``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("n_equal"))
    ordered = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = counts.select(
        value, "n_equal",
        F.coalesce(F.sum("n_equal").over(ordered), F.lit(0)).cast("long").alias("n_below"),
        F.sum("n_equal").over(everything).cast("long").alias("n_total"))
    return ranked.withColumn("n_above", F.col("n_total") - F.col("n_below") - F.col("n_equal"))


def with_value_ranks(df: DataFrame, value: str) -> DataFrame:
    """Attach ``n_equal, n_below, n_above, n_total`` for each row's value (null for null)."""
    return join_by_key(df, value_counts(df, value), [value], weight="n_equal")


def average_rank(prefix: str = "") -> F.Column:
    """Ascending rank with ties given the mean of their positions (1-based)."""
    return F.col(f"{prefix}n_below") + (F.col(f"{prefix}n_equal") + F.lit(1)) / F.lit(2.0)


def with_average_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add the ascending, tie-averaged rank of ``value`` as ``out`` (null for null values)."""
    ranked = with_value_ranks(df, value)
    return ranked.withColumn(out, average_rank()).drop("n_equal", "n_below", "n_above", "n_total")


def with_competition_rank(df: DataFrame, value: str, out: str, descending: bool = True) -> DataFrame:
    """Add 1 + the number of rows with a strictly larger (or smaller) value."""
    ranked = with_value_ranks(df, value)
    side = "n_above" if descending else "n_below"
    return ranked.withColumn(out, (F.col(side) + F.lit(1)).cast("long")).drop(
        "n_equal", "n_below", "n_above", "n_total")


def top_with_ties(df: DataFrame, value: str, n: int, rank_out: str = "rank",
                  largest: bool = True) -> DataFrame:
    """Rows for which fewer than ``n`` rows have a strictly larger (smaller) value.

    Ties at the boundary are all kept, so the result may exceed ``n`` rows;
    ``rank_out`` is 1 plus the number of strictly better rows.
    """
    ranked = with_value_ranks(df, value)
    side = "n_above" if largest else "n_below"
    return (ranked.where(F.col(side) < F.lit(n))
            .withColumn(rank_out, (F.col(side) + F.lit(1)).cast("long"))
            .drop("n_equal", "n_below", "n_above", "n_total"))


def numbered(df: DataFrame, order: list[F.Column], out: str = "position") -> DataFrame:
    """Write and return the rows with ``out``, their place in the given order from 0 on.

    Rows are dealt to tasks by ranges of the order and numbered there; each range starts where
    those before it end, so no task sorts or counts all rows.
    """
    place = F.monotonically_increasing_id()
    rows = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "numbered")
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote a range.
    starts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        out, F.col("_start") + F.col("_place") - F.shiftleft(F.col("_part"), 33)).drop("_part", "_place", "_start")
