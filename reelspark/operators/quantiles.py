"""Exact grouped quantiles (linear interpolation) without holding a group in one buffer.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, which fails when a group holds a large share of a big table.  Here the
order statistics a quantile needs are found by refinement: each round counts
the rows of every still-open target's value bracket in ``buckets`` equal-width
buckets (a table of at most targets x buckets rows), keeps the bucket that
holds the target rank -- narrowed to the smallest and largest value actually
in it -- and stops once the bracket is a single value or holds at most
``final_rows`` rows, which are then ranked directly.  Bucketing is monotone
in the value, so a bucket's [min, max] contains exactly its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                    buckets: int = 4096, final_rows: int = 50_000) -> DataFrame:
    """Per group: ``n`` and one column ``q<i>`` per probability (positions (n-1)p)."""
    spark = df.sparkSession
    rows = df.where(F.col(value).isNotNull()).select(F.col(group).alias("_g"),
                                                     F.col(value).cast("double").alias("_x"))
    stats = rows.groupBy("_g").agg(F.count("*").alias("n"), F.min("_x").alias("lo"),
                                   F.max("_x").alias("hi")).collect()
    # Targets: (group, 0-based rank) -> bracket [lo, hi], rows below lo, rows in bracket.
    state = {}
    for r in stats:
        for p in probs:
            pos = (r["n"] - 1) * p
            for k in {math.floor(pos), math.ceil(pos)}:
                state[(r["_g"], k)] = [r["lo"], r["hi"], 0, r["n"]]
    resolved = {}
    open_targets = {key: s for key, s in state.items() if s[0] == s[1]}
    for key, s in open_targets.items():
        resolved[key] = s[0]
    pending = {key: s for key, s in state.items() if key not in resolved}
    schema = "_g {0}, _k long, _lo double, _hi double, _below long".format(
        dict(df.dtypes)[group])
    while pending:
        small = {key: s for key, s in pending.items() if s[3] <= final_rows}
        large = {key: s for key, s in pending.items() if s[3] > final_rows}
        if small:
            targets = spark.createDataFrame(
                [(g, k, s[0], s[1], s[2]) for (g, k), s in small.items()], schema)
            inside = rows.join(F.broadcast(targets), "_g").where(
                (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
            ranked = inside.withColumn("_r", F.row_number().over(
                Window.partitionBy("_g", "_k").orderBy("_x")) - 1 + F.col("_below"))
            for r in ranked.where(F.col("_r") == F.col("_k")).select("_g", "_k", "_x").collect():
                resolved[(r["_g"], r["_k"])] = r["_x"]
        pending = {}
        if large:
            targets = spark.createDataFrame(
                [(g, k, s[0], s[1], s[2]) for (g, k), s in large.items()], schema)
            inside = rows.join(F.broadcast(targets), "_g").where(
                (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
            width = F.col("_hi") - F.col("_lo")
            bucket = F.least(F.floor((F.col("_x") - F.col("_lo")) / width * F.lit(buckets)),
                             F.lit(buckets - 1)).cast("long")
            counts = inside.groupBy("_g", "_k", "_below", bucket.alias("_b")).agg(
                F.count("*").alias("_c"), F.min("_x").alias("_min"), F.max("_x").alias("_max"))
            before = F.coalesce(F.sum("_c").over(Window.partitionBy("_g", "_k").orderBy("_b")
                                                 .rowsBetween(Window.unboundedPreceding, -1)),
                                F.lit(0))
            located = counts.withColumn("_start", F.col("_below") + before).where(
                (F.col("_start") <= F.col("_k")) & (F.col("_k") < F.col("_start") + F.col("_c")))
            for r in located.collect():
                key = (r["_g"], r["_k"])
                if r["_min"] == r["_max"]:
                    resolved[key] = r["_min"]
                else:
                    pending[key] = [r["_min"], r["_max"], r["_start"], r["_c"]]
    out = []
    for r in stats:
        n = r["n"]
        values = []
        for p in probs:
            pos = (n - 1) * p
            k0, k1 = math.floor(pos), math.ceil(pos)
            v0, v1 = resolved[(r["_g"], k0)], resolved[(r["_g"], k1)]
            values.append(v0 + (pos - k0) * (v1 - v0))
        out.append((r["_g"], n, *values))
    cols = ", ".join(f"q{i} double" for i in range(len(probs)))
    return spark.createDataFrame(out, f"{group} {dict(df.dtypes)[group]}, n long, {cols}")
