"""Merges: catalogue release diff and upsert, and keep-the-latest rating upserts.

Every merge is a keyed aggregation or an outer join on the table key, so it
partitions by key and runs in one shuffle; choosing the winner per key uses
``max_by`` over a struct whose field order is the tie-break order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def release_diff(movies: DataFrame, release: DataFrame) -> DataFrame:
    """Status of every movie id in either side: new, missing, changed or same."""
    cur = movies.select("movie_id", F.col("title").alias("_ct"), F.col("genres").alias("_cg"),
                        F.lit(True).alias("_in_cur"))
    rel = release.select("movie_id", F.col("title").alias("_rt"), F.col("genres").alias("_rg"),
                         F.lit(True).alias("_in_rel"))
    both = cur.join(rel, "movie_id", "full_outer")
    present = F.coalesce(F.col("_in_cur"), F.lit(False)) & F.coalesce(F.col("_in_rel"), F.lit(False))
    title_changed = present & ~F.col("_ct").eqNullSafe(F.col("_rt"))
    genres_changed = present & ~F.col("_cg").eqNullSafe(F.col("_rg"))
    status = (F.when(F.col("_in_cur").isNull(), F.lit("new"))
              .when(F.col("_in_rel").isNull(), F.lit("missing"))
              .when(title_changed | genres_changed, F.lit("changed"))
              .otherwise(F.lit("same")))
    return both.select("movie_id", status.alias("status"),
                       title_changed.alias("title_changed"), genres_changed.alias("genres_changed"))


def upsert_catalogue(movies: DataFrame, release: DataFrame) -> DataFrame:
    """Catalogue after the release: release lines replace title and genres, new ids are
    inserted, other movies stay as they are (``origin`` tells which)."""
    cur = movies.select("movie_id", F.col("title").alias("_ct"), F.col("genres").alias("_cg"))
    rel = release.select("movie_id", F.col("title").alias("_rt"), F.col("genres").alias("_rg"),
                         F.lit(True).alias("_in_rel"))
    both = cur.join(rel, "movie_id", "full_outer")
    from_release = F.coalesce(F.col("_in_rel"), F.lit(False))
    return both.select(
        "movie_id",
        F.when(from_release, F.col("_rt")).otherwise(F.col("_ct")).alias("title"),
        F.when(from_release, F.col("_rg")).otherwise(F.col("_cg")).alias("genres"),
        F.when(from_release, F.lit("release")).otherwise(F.lit("kept")).alias("origin"))


def keep_latest(candidates: DataFrame, order: list[Column]) -> DataFrame:
    """One row per (user_id, movie_id): the candidate that is largest in ``order``.

    Struct comparison treats null as smallest, so a null time is the oldest and a
    null rating loses a tie to a non-null one.
    """
    winner = F.max_by(F.struct("rating", "rated_at"), F.struct(*order))
    return candidates.groupBy("user_id", "movie_id").agg(winner.alias("_w")).select(
        "user_id", "movie_id", F.col("_w.rating").alias("rating"),
        F.col("_w.rated_at").alias("rated_at"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating per user and movie; ties prefer the larger, then a non-null rating."""
    return keep_latest(ratings, [F.col("rated_at"), F.col("rating"), F.col("rating").isNotNull()])


def upsert_latest(ratings: DataFrame, new_rows: DataFrame, *sequence: str) -> DataFrame:
    """Ratings plus new rows, keeping per user and movie the latest rating.

    Ties on time prefer new rows, then the larger ``sequence`` (drop and line, or event
    id), then the larger rating, then a non-null rating.
    """
    old = ratings.select("user_id", "movie_id", "rating", "rated_at", F.lit(0).alias("_new"),
                         *[F.lit(None).cast("long").alias(f"_{c}") for c in sequence])
    new = new_rows.select("user_id", "movie_id", "rating", "rated_at", F.lit(1).alias("_new"),
                          *[F.col(c).cast("long").alias(f"_{c}") for c in sequence])
    order = [F.col("rated_at"), F.col("_new"), *[F.col(f"_{c}") for c in sequence], F.col("rating"),
             F.col("rating").isNotNull()]
    return keep_latest(old.unionByName(new), order)


def newest_release(releases: DataFrame) -> DataFrame:
    """Title and genres of each movie in the last release (``drop``) that names it."""
    return (releases.groupBy("movie_id").agg(F.max_by(F.struct("title", "genres"), "drop").alias("_last"))
            .select("movie_id", "_last.title", "_last.genres"))


def refresh_report(before: DataFrame, after: DataFrame, movies: DataFrame, catalogue: DataFrame,
                   new_ratings: DataFrame) -> DataFrame:
    """What a refresh changed, for each movie with new ratings or a new or changed catalogue row:
    its title, its ``catalogue_change``, and rating count and mean before and after."""
    def per_movie(ratings: DataFrame, when: str) -> DataFrame:
        return ratings.groupBy("movie_id").agg(F.count("*").alias(f"n_{when}"),
                                               F.avg("rating").alias(f"mean_{when}"))

    changes = (release_diff(movies, catalogue).where(F.col("status").isin("new", "changed"))
               .select("movie_id", F.col("status").alias("change")))
    touched = new_ratings.select("movie_id").distinct().join(changes, "movie_id", "full_outer")
    return (touched.join(catalogue.select("movie_id", "title"), "movie_id", "left")
            .join(per_movie(before, "before"), "movie_id", "left")
            .join(per_movie(after, "after"), "movie_id", "left")
            .select("movie_id", "title", F.coalesce("change", F.lit("same")).alias("catalogue_change"),
                    F.coalesce("n_before", F.lit(0)).alias("n_before"),
                    F.coalesce("n_after", F.lit(0)).alias("n_after"), "mean_before", "mean_after"))
