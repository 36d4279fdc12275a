"""Residual diagnostics of a fitted predictor: calibration, box statistics, error by group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.joins import join_by_key
from reelspark.operators.quantiles import exact_quantiles
from reelspark.operators.ranking import with_average_rank


def calibration(scored: DataFrame, label: str = "rating", estimate: str = "estimate") -> DataFrame:
    """Per true rating value: rows with an estimate, mean and sd of the estimate, mean residual."""
    rows = scored.where(F.col(estimate).isNotNull())
    return rows.groupBy(label).agg(
        F.count("*").alias("n"), F.avg(estimate).alias("mean_estimate"),
        F.stddev_samp(estimate).alias("sd_estimate"),
        F.avg(F.col(label) - F.col(estimate)).alias("mean_residual"))


def box_stats(scored: DataFrame, label: str = "rating", estimate: str = "estimate") -> DataFrame:
    """Per true rating value: quartiles (linear interpolation), whiskers within 1.5 IQR, outliers.

    Quartiles come from :func:`reelspark.operators.quantiles.exact_quantiles`,
    which never holds a whole group in one buffer; the whiskers need one more
    pass against the per-group quartiles, a table with one row per label value.
    """
    rows = scored.where(F.col(estimate).isNotNull()).select(label, estimate)
    quart = exact_quantiles(rows, label, estimate, [0.25, 0.5, 0.75]).select(
        label, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"))
    quart = quart.withColumn("_lo", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))) \
                 .withColumn("_hi", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    e = F.col(estimate)
    limits = join_by_key(rows, quart.select(label, "_lo", "_hi", "n"), [label], weight="n")
    whiskers = limits.groupBy(label).agg(
        F.min(F.when(e >= F.col("_lo"), e)).alias("lower_whisker"),
        F.max(F.when(e <= F.col("_hi"), e)).alias("upper_whisker"),
        F.count_if((e < F.col("_lo")) | (e > F.col("_hi"))).alias("n_outliers"))
    return quart.join(whiskers, label).select(
        label, "n", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "n_outliers")


def truncated_error(scored: DataFrame, label: str = "rating", estimate: str = "estimate"
                    ) -> DataFrame:
    """Mean truncated and plain squared error by user activity rank, movie mean, user mean
    and genre rank; ranks are ascending and tie-averaged."""
    user_counts = scored.groupBy("user_id").agg(F.count("*").alias("_user_rows"))
    user_rank = with_average_rank(user_counts, "_user_rows", "_user_rank").select(
        "user_id", "_user_rank", "_user_rows")
    genre_means = scored.groupBy("genres").agg(F.first("genre_mean_rating").alias("_g"),
                                               F.count("*").alias("_genre_rows"))
    genre_rank = with_average_rank(genre_means, "_g", "_genre_rank").select(
        "genres", "_genre_rank", "_genre_rows")
    rows = scored.where(F.col(estimate).isNotNull())
    rows = join_by_key(rows, user_rank, ["user_id"], weight="_user_rows")
    rows = join_by_key(rows, genre_rank, ["genres"], weight="_genre_rows")
    sq = F.pow(F.col(label) - F.col(estimate), F.lit(2.0))
    pairs = F.array(
        F.struct(F.lit("user_activity_rank").alias("grouping"),
                 F.col("_user_rank").cast("double").alias("value")),
        F.struct(F.lit("movie_mean").alias("grouping"),
                 F.col("movie_mean_rating").cast("double").alias("value")),
        F.struct(F.lit("user_mean").alias("grouping"),
                 F.col("user_mean_rating").cast("double").alias("value")),
        F.struct(F.lit("genre_rank").alias("grouping"),
                 F.col("_genre_rank").cast("double").alias("value")))
    exploded = rows.select(F.inline(pairs), sq.alias("_sq"))
    return exploded.groupBy("grouping", "value").agg(
        F.count("*").alias("n"), F.avg(F.floor("_sq")).alias("mean_trunc_sq"),
        F.avg("_sq").alias("mean_sq"))
