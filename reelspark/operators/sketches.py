"""One-pass heavy hitters with a mergeable Misra-Gries summary.

Each partition streams its Arrow batches through a Misra-Gries summary of
``counters`` entries, which under-counts any value by at most n_p/(counters+1)
for a partition of n_p rows.  Summing the per-partition summaries therefore
under-counts by at most N/(counters+1) overall.  Only the summaries -- at most
``counters`` rows per partition -- are shuffled, never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.sources.snapshot import materialize

DEFAULT_COUNTERS = 4000


def _summaries(counters: int):
    """Per-partition summariser; self-contained so it pickles by value onto any worker."""
    def summarise(batches):
        import pandas as pd

        def reduce(counts):
            if len(counts) <= counters:
                return counts
            ordered = counts.sort_values(ascending=False, kind="stable")
            kept = ordered.iloc[:counters] - ordered.iloc[counters]
            return kept[kept > 0]

        summary = pd.Series(dtype="int64")
        null_count = 0
        rows = 0
        for batch in batches:
            values = batch["value"]
            rows += len(values)
            null_count += int(values.isna().sum())
            present = values.dropna()
            if present.empty:
                continue
            merged = summary.add(present.value_counts(), fill_value=0).astype("int64")
            summary = reduce(merged)
        out = pd.DataFrame({"kind": "value", "value": summary.index, "is_null": False,
                            "count": summary.values.astype("int64")})
        extra = pd.DataFrame({"kind": ["null", "rows"], "value": [None, None],
                              "is_null": [True, False], "count": [null_count, rows]})
        yield pd.concat([out, extra], ignore_index=True)
    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float,
                  counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Values of ``column`` (null one value) holding at least ``share`` of all rows.

    Returns ``column, est_count, share``.  est_count under-counts by at most
    N/(counters+1); values with at least ``share`` of the rows are always
    returned, and values below ``share`` minus that error never are.  Nulls are
    counted exactly.
    """
    value_type = df.schema[column].dataType
    schema = T.StructType([T.StructField("kind", T.StringType()),
                           T.StructField("value", value_type),
                           T.StructField("is_null", T.BooleanType()),
                           T.StructField("count", T.LongType())])
    summary = (df.select(F.col(column).alias("value"))
               .mapInPandas(_summaries(counters), schema)
               .groupBy("kind", "value", "is_null").agg(F.sum("count").alias("count")))
    summary = materialize(summary, "heavy_hitter_summary")
    total = summary.where(F.col("kind") == "rows").agg(F.sum("count")).first()[0] or 0
    error = total / (counters + 1)
    threshold = max(share * total - error, 0.0)
    found = summary.where((F.col("kind") != "rows") & (F.col("count") > 0)
                          & (F.col("count") >= F.lit(threshold)))
    return found.select(F.col("value").alias(column), F.col("count").alias("est_count"),
                        (F.col("count") / F.lit(float(total) if total else 1.0)).alias("share"))
