"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 1_000


def running_total(df: DataFrame, group: str, order: str, ties: list[str], weight: str,
                  out: str = "before", rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Add ``out``: the total ``weight`` of the group's rows that come earlier.

    Rows of a group are ordered by ``order``, a 64-bit hash, then by ``ties``.
    A group is cut into cells of about ``rows_per_cell`` rows along the hash,
    so the running sum of a group that holds most of the table is taken by many
    tasks; only one row per cell is summed per group.  ``group`` must not be
    null, and ``df`` must give the same rows whenever it is read.  One row per
    group is broadcast, so groups must be few: arcs of a ring or sources, not ids.
    """
    cells = df.groupBy(group).agg((F.count("*") / rows_per_cell + 1).cast("long").alias("_cells"))
    place = F.col(order) / F.lit(2.0 ** 64) + 0.5
    cut = df.join(F.broadcast(cells), group).withColumn(
        "_cell", F.least((place * F.col("_cells")).cast("long"), F.col("_cells") - 1)).drop("_cells")
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_cell").agg(F.sum(weight).alias("_total"))
              .select(group, "_cell", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, "_cell").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(starts, [group, "_cell"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .drop("_cell", "_start"))
