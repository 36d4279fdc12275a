"""Seeded, rating-stratified hold-out splits with exact sizes, and cold-start repair.

Strata are the intervals between the distinct 0/25/50/75/100% quantiles of
the rating (linear interpolation), closed on the right, the minimum in the
first.  Each stratum of n rows holds out exactly ceil(n * p) rows, computed
in integers.  Which rows is fixed by a seeded 64-bit hash of the row's
values, so the choice does not depend on partitioning or row order.

A window over a stratum would send a quarter of the table to one task.
Instead rows are counted per (stratum, hash bucket) -- a table bounded by
strata x 2^14 -- the bucket where each stratum's running count crosses its
quota is found on that small table, whole buckets below it are held, and
only rows of the boundary bucket are ranked.  Identical repeated rows have
the same hash; any choice among them gives the same multiset.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.joins import join_by_key
from reelspark.sources.snapshot import materialize

BUCKET_BITS = 14
HASH_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def cut_points(df: DataFrame, rating: str = "rating") -> list[float]:
    """Distinct 0/25/50/75/100% quantiles of the non-null ratings (exact, interpolated)."""
    row = df.where(F.col(rating).isNotNull()).agg(
        F.percentile(rating, [0.0, 0.25, 0.5, 0.75, 1.0]).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return sorted(set(float(v) for v in row["q"]))


def stratum_of(rating: str | Column, cuts: list[float]) -> Column:
    """1-based stratum of each rating; null for a null rating."""
    r = F.col(rating) if isinstance(rating, str) else rating
    if not cuts:
        return F.lit(None).cast("int")
    s = F.lit(1)
    for c in cuts[1:-1]:
        s = s + F.when(r > F.lit(c), F.lit(1)).otherwise(F.lit(0))
    return F.when(r.isNotNull(), s.cast("int"))


def _quota_expr(n_col: str, fraction: float) -> Column:
    f = Fraction(str(fraction))
    return F.expr(f"(`{n_col}` * {f.numerator} + {f.denominator - 1}) div {f.denominator}")


def strata_table(df: DataFrame, rating: str = "rating",
                 fractions: tuple[float, ...] = (0.1, 0.2)) -> DataFrame:
    """One row per stratum: bounds, size and the exact quota for each fraction."""
    cuts = cut_points(df, rating)
    spark = df.sparkSession
    if not cuts:
        return spark.createDataFrame([], "stratum int, lower double, upper double, n long" + "".join(
            f", quota_{round(p * 100)} long" for p in fractions))
    bounds = [(1, cuts[0], cuts[min(1, len(cuts) - 1)])] + [
        (i, cuts[i - 1], cuts[i]) for i in range(2, len(cuts))]
    sizes = df.where(F.col(rating).isNotNull()).groupBy(
        stratum_of(rating, cuts).alias("stratum")).agg(F.count("*").alias("n"))
    table = spark.createDataFrame(bounds, "stratum int, lower double, upper double").join(
        sizes, "stratum", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    for p in fractions:
        name = f"quota_{round(p * 100)}"
        table = table.withColumn(name, _quota_expr("n", p).cast("long"))
    return table


def stratified_holdout(df: DataFrame, fraction: float = 0.1, seed: int = 2,
                       rating: str = "rating", hash_columns: list[str] | None = None,
                       flag: str = "held") -> DataFrame:
    """Every row of ``df`` with ``flag`` true for exactly ceil(n * fraction) rows per stratum."""
    hash_columns = hash_columns or HASH_COLUMNS
    cuts = cut_points(df, rating)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in hash_columns])
    keyed = df.withColumn("_stratum", stratum_of(rating, cuts)).withColumn("_h", h) \
              .withColumn("_bucket", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    counts = keyed.where(F.col("_stratum").isNotNull()).groupBy("_stratum", "_bucket").agg(
        F.count("*").alias("_c"))
    running = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_stratum")
    cum = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(whole))
    cum = cum.withColumn("_quota", _quota_expr("_n", fraction))
    boundary = (cum.where((F.col("_cum") >= F.col("_quota")) & (F.col("_quota") > 0))
                .groupBy("_stratum").agg(F.min_by(F.struct("_bucket", "_cum", "_c", "_quota"),
                                                  "_bucket").alias("_b"))
                .select("_stratum", F.col("_b._bucket").alias("_edge"),
                        (F.col("_b._quota") - (F.col("_b._cum") - F.col("_b._c"))).alias("_need")))
    # Boundary table: one row per stratum (at most four), so the broadcast is bounded.
    marked = keyed.join(F.broadcast(boundary), "_stratum", "left")
    edge = F.col("_bucket") == F.col("_edge")
    settled = marked.where(~F.coalesce(edge, F.lit(False))).withColumn(
        flag, F.coalesce(F.col("_bucket") < F.col("_edge"), F.lit(False)))
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in hash_columns]
    ranked = marked.where(F.coalesce(edge, F.lit(False))).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_stratum").orderBy(*order)))
    ranked = ranked.withColumn(flag, F.col("_rn") <= F.col("_need")).drop("_rn")
    out = settled.unionByName(ranked)
    return out.drop("_stratum", "_h", "_bucket", "_edge", "_need")


def cold_start_repair(df: DataFrame, held: str = "held", part: str = "part") -> DataFrame:
    """Label held rows 'validation' only when their user and movie both occur in a
    non-held row; every other row is 'development'."""
    candidate = F.coalesce(F.col(held), F.lit(False))

    def only_held(key: str) -> DataFrame:
        return df.groupBy(key).agg(F.min(candidate).alias("_lost")).where("_lost").withColumnRenamed("_lost", f"_lost_{key}")

    movies = materialize(only_held("movie_id"), "movies_only_held")
    # Other rows stay where they are, so only the candidates meet the users and movies that would be lost.
    moved = join_by_key(df.where(candidate), movies, ["movie_id"], table_rows=movies.count())
    moved = join_by_key(moved, only_held("user_id"), ["user_id"])
    lost = F.coalesce("_lost_user_id", "_lost_movie_id", F.lit(False))
    return df.where(~candidate).withColumn(part, F.lit("development")).unionByName(moved.withColumn(
        part, F.when(lost, "development").otherwise("validation")).drop("_lost_user_id", "_lost_movie_id")).drop(held)
