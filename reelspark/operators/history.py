"""What was known before each rating: running totals in order of time, for any number of rows.

A window over one movie, or over all rows, would put a popular movie or the whole table into one
task.  So the rows of a key with many of them are dealt to tasks by day.  Each day is added up for itself and
takes over the totals of the days before it, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.columns import rmse
from reelspark.operators.joins import TASK_ROWS, join_by_key, shuffled
from reelspark.sources.snapshot import materialize

#: Length of a day in the unit of time.
DAY = 86_400


def with_earlier_totals(rows: DataFrame, keys: list[str], prefix: str, time: str = "rated_at", value: str = "rating",
                        source: DataFrame | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Rows with ``<prefix>_n`` and ``<prefix>_sum``: number and sum of ``value`` over the rows of the same
    ``keys`` (none: all rows) with a strictly smaller ``time``.

    ``time`` is a whole number without nulls.  ``source`` has the same rows, where ``rows`` take long to make.
    Keys with more than ``task_rows`` rows are dealt to tasks by day.
    """
    n, total = f"{prefix}_n", f"{prefix}_sum"
    source = rows if source is None else source
    n_rows = source.count()
    if keys:
        large = materialize(source.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > task_rows)
                            .select(*keys, F.lit(True).alias("_large")), "large_keys")
        n_large = large.count()

    def with_days(df: DataFrame) -> DataFrame:
        df = join_by_key(df, large, keys, table_rows=n_large) if keys else df.withColumn("_large", F.lit(n_rows > task_rows))
        return df.withColumn("_day", F.when(F.col("_large"), F.floor(F.col(time) / F.lit(DAY)))).drop("_large")

    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = materialize(
        with_days(source).where("_day IS NOT NULL").groupBy(*keys, "_day").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
        .select(*keys, "_day", F.sum("_n").over(before).alias("_n"), F.sum("_sum").over(before).alias("_sum")), "earlier_days")
    earlier = Window.partitionBy(*keys, "_day").orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    inside = shuffled(with_days(rows), n_rows, *keys, "_day").withColumns({n: F.count("*").over(earlier), total: F.sum(value).over(earlier)})
    zero = F.lit(0)
    return join_by_key(inside, carried, [*keys, "_day"], table_rows=carried.count()).select(
        *rows.columns, (F.col(n) + F.coalesce("_n", zero)).alias(n),
        (F.coalesce(total, zero) + F.coalesce("_sum", zero)).alias(total))


def error_by_experience(ratings: DataFrame) -> DataFrame:
    """``n_before, n_ratings, rmse_average, rmse_movie, rmse_user, rmse_both``: how well means of earlier ratings
    predict a rating, by how many ratings its user had given before.

    ``ratings`` has ``user_id, movie_id, rating, rated_at`` without nulls.  A movie or user without
    earlier ratings is given the mean of all of them.  Ratings before which there are none are left out.
    """
    rows = ratings.select("user_id", "movie_id", "rating", "rated_at")
    # Totals become a prediction at once, so that the next shuffle moves one number for each.
    for name, keys in (("average", []), ("movie", ["movie_id"]), ("user", ["user_id"])):
        rows = with_earlier_totals(rows, keys, "before", source=ratings)
        mean = F.when(F.col("before_n") > 0, F.col("before_sum") / F.greatest(F.col("before_n"), F.lit(1)))
        rows = rows.withColumn(name, F.coalesce(mean, F.col("average")) if keys else mean).drop("before_sum")
        rows = rows.withColumnRenamed("before_n", "n_before") if name == "user" else rows.drop("before_n")
    predictions = {name: F.col(name) for name in ("average", "movie", "user")} | {"both": (F.col("user") + F.col("movie")) / 2}
    return rows.where("average IS NOT NULL").groupBy("n_before").agg(
        F.count("*").alias("n_ratings"), *[rmse("rating", p).alias(f"rmse_{name}") for name, p in predictions.items()]).orderBy("n_before")
