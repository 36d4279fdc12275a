"""Whether lists of recommended movies hold the rating that was hidden from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.joins import join_by_key
from reelspark.operators.ranking import numbered

#: Lists that are the same for all users but for the movies they have rated, and their order.
PLAIN_LISTS = {"most_rated": "n", "best_mean": "mean"}


def plain_list_hits(marked: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, movie_id, rating, most_rated, best_mean`` for each hidden row: whether its movie is among
    the first ``k`` of each list that the user has not rated otherwise.

    ``marked`` has ``user_id, movie_id, rating, hidden``, with one hidden row for a user at most.  No list is
    written out: a movie's place in a user's list is its place among all movies, less the user's own before it.
    """
    movies = marked.where("NOT hidden").groupBy("movie_id").agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
    for name, value in PLAIN_LISTS.items():
        movies = numbered(movies, [F.desc(value), F.asc("movie_id")], name)
    rows = join_by_key(marked, movies.drop("mean"), ["movie_id"], weight="n", table_rows=movies.count())
    # Shown rows need no more than their places, so the rest isn't shuffled.
    rows = rows.select("user_id", "hidden", *[F.when(F.col("hidden"), F.col(c)).alias(c) for c in ("movie_id", "rating")],
                       *[F.col(name).cast("int").alias(name) for name in PLAIN_LISTS])
    user = Window.partitionBy("user_id")
    rows = rows.withColumns({f"_{name}": F.max(F.when(F.col("hidden"), F.col(name))).over(user) for name in PLAIN_LISTS})
    hidden = {name: F.max(F.when(F.col("hidden"), F.col(name))).alias(name) for name in ("movie_id", "rating")}
    hits = [F.coalesce(F.max(f"_{name}") - F.count_if(~F.col("hidden") & (F.col(name) < F.col(f"_{name}"))) < k, F.lit(False)).alias(name)
            for name in PLAIN_LISTS]
    return rows.groupBy("user_id").agg(*hidden.values(), *hits).where("movie_id IS NOT NULL")


def hit_table(hits: DataFrame, lists: list[str]) -> DataFrame:
    """``list, n_users, n_hits, hit_rate, mean_rating_hits, mean_rating_others``: one row for each boolean column of ``lists``."""
    rows = F.array(*[F.struct(
        F.lit(name).alias("list"), F.count("*").alias("n_users"), F.count_if(name).alias("n_hits"),
        F.try_divide(F.count_if(name).cast("double"), F.count("*")).alias("hit_rate"),
        F.avg(F.when(F.col(name), F.col("rating"))).alias("mean_rating_hits"),
        F.avg(F.when(~F.col(name), F.col("rating"))).alias("mean_rating_others")) for name in lists])
    return hits.agg(rows.alias("lists")).select(F.inline("lists"))
