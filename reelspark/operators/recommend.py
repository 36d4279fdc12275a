"""The unseen movies that a linear rating model predicts highest for each user.

Most of a prediction depends on the user or the movie alone, so users agree on the order of movies:

* in a genre where the user has a mean of their own, movies are in order of their own part;
* in all others the user's part is the same, and movies of all these genres share one order.

So there is one ranked list for each genre and one for all movies.  A user reads the first places
of the lists that apply, and reads on only where too few of the movies were unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.columns import clamp, release_year
from reelspark.operators.features import RatingFeatureModel
from reelspark.operators.joins import join_by_key
from reelspark.operators.ranking import numbered
from reelspark.operators.regression import LinearFit
from reelspark.sources.snapshot import materialize

#: Name of the list of all movies; those of genres start with "=".
ALL_MOVIES = "*"
#: List places of up to this many rows are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 200_000
#: How much longer each further stretch of a list is than the one before.
GROWTH = 8


def list_of(genres: str | Column) -> Column:
    """The list of a genres string; null is a group of its own."""
    return F.coalesce(F.concat(F.lit("="), genres), F.lit("null"))


def movie_features(movies: DataFrame, model: RatingFeatureModel) -> DataFrame:
    """``movie_id, title, list, movie_mean_rating, genre_mean_rating, year`` of all movies with a year."""
    mean = F.lit(model.global_mean).cast("double")
    known = movies.select("movie_id", "title", "genres", release_year("title").alias("year")).where("year IS NOT NULL")
    rows = join_by_key(known, model.movie_stats.select("movie_id", "movie_mean_rating"), ["movie_id"])
    rows = join_by_key(rows, model.genre_stats, ["genres"], weight="genre_rows", table_rows=model.sizes.get("genre"))
    return rows.select("movie_id", "title", list_of("genres").alias("list"),
                       *[F.coalesce(c, mean).alias(c) for c in ("movie_mean_rating", "genre_mean_rating")], "year")


def ranked_lists(movies: DataFrame, fit: LinearFit) -> DataFrame:
    """Every movie in the list of its genres and in that of all movies, with its ``place`` from 0 on."""
    def weight(name: str) -> float:
        return fit.coefficients.get(name) or 0.0

    own = weight("movie_mean_rating") * F.col("movie_mean_rating") + weight("year") * F.col("year")
    shared = own + weight("user_genre_mean") / 2 * F.col("movie_mean_rating") + (
        weight("genre_mean_rating") * F.col("genre_mean_rating"))
    rows = movies.withColumnRenamed("list", "genre").drop("title")
    both = rows.select("*", F.col("genre").alias("list"), own.alias("part")).unionByName(
        rows.select("*", F.lit(ALL_MOVIES).alias("list"), shared.alias("part")))
    placed = numbered(both, [F.asc("list"), F.desc("part"), F.asc("movie_id")])
    starts = placed.groupBy("list").agg(F.min("position").alias("start"), F.count("*").alias("length"))
    return join_by_key(placed, starts, ["list"], weight="length").withColumn(
        "place", F.col("position") - F.col("start")).drop("position", "start", "part")


def users_with_ratings(ratings: DataFrame, model: RatingFeatureModel) -> DataFrame:
    """``user_id, user_mean_rating, seen, own``: movies that the user rated, and the lists of genres in which the user
    has a mean of their own, with these means.  Both have at most an entry for each movie."""
    seen = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    own_mean = (F.col("cell_rows") >= model.min_cell_rows) & F.col("cell_mean").isNotNull()
    users = model.cell_stats.groupBy("user_id").agg(
        F.first("user_mean_rating").alias("user_mean_rating"),
        F.map_from_entries(F.collect_list(F.when(own_mean, F.struct(list_of("genres").alias("genre"), "cell_mean")))).alias("own"))
    return users.join(seen, "user_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>")))


def top_unseen(ratings: DataFrame, movies: DataFrame, model: RatingFeatureModel, fit: LinearFit, k: int = 10,
               least_seen: int = 0) -> DataFrame:
    """``user_id, rank, movie_id, title, estimate``: the ``k`` movies without a rating of the user that
    ``fit`` predicts highest, equal predictions by movie id.

    ``model`` and ``fit`` are learned from ``ratings``.  Movies without a release year have no
    prediction and are left out; a user with few movies left gets fewer.
    Users who have rated fewer than ``least_seen`` movies get none.
    """
    mean = F.lit(model.global_mean).cast("double")
    catalogue = materialize(movie_features(movies, model), "movie_features")
    lists = materialize(ranked_lists(catalogue, fit), "ranked_lists")
    users = materialize(users_with_ratings(ratings, model).where(F.size("seen") >= least_seen), "users_with_ratings")
    user = F.coalesce("user_mean_rating", mean)
    own_lists = F.explode(F.concat(F.array(F.lit(ALL_MOVIES)), F.map_keys("own")))
    # Users stay where they are for the first places of their lists; only those who read on are joined again.
    reading = users.select("*", own_lists.alias("list"), F.lit(k).cast("long").alias("wanted"))

    found, low, high = [], 0, 2 * k
    while True:
        stretch = lists.where(F.col("place").between(low, high - 1))
        few = stretch.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
        places = F.explode(F.sequence(F.lit(low).cast("long"), F.lit(high - 1).cast("long")))
        if few:
            read = reading.withColumn("place", places).join(F.broadcast(stretch), ["list", "place"])
        else:
            read = reading.select("user_id", "list", places.alias("place")).join(stretch, ["list", "place"]).join(users, "user_id")
        # Movies of a genre with a mean of its own are read in the list of that genre.
        unseen = read.withColumn("cell_mean", F.try_element_at("own", "genre")).where(
            ~F.array_contains("seen", F.col("movie_id")) & ((F.col("list") == ALL_MOVIES) == F.col("cell_mean").isNull()))
        found.append(materialize(unseen.withColumn("user_mean_rating", user).withColumn(
            "user_genre_mean", F.coalesce("cell_mean", (F.col("user_mean_rating") + F.col("movie_mean_rating")) / F.lit(2.0))).select(
            "user_id", "list", "movie_id", fit.prediction().alias("prediction")), "unseen_movies"))
        longer = lists.where(F.col("place") == high).select("list")
        if longer.isEmpty():
            break
        enough = found[-1].groupBy("user_id", "list").agg(F.count("*").alias("n"))
        reading_on = materialize(
            reading.select("user_id", "list", "wanted").join(enough, ["user_id", "list"], "left").withColumn("wanted", F.col("wanted") - F.coalesce("n", F.lit(0)))
            .where("wanted > 0").drop("n").join(F.broadcast(longer) if few else longer, "list", "left_semi"), "reading_on")
        if reading_on.isEmpty():
            break
        reading = reading_on.join(users, "user_id")
        low, high = high, high * GROWTH

    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    best = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "movie_id")
    top = materialize(rows.drop("list").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "top_unseen")
    titles = materialize(top.groupBy("movie_id").agg(F.count("*").alias("n")).join(
        catalogue.select("movie_id", "title"), "movie_id"), "recommended_titles")
    return join_by_key(top, titles, ["movie_id"], weight="n", table_rows=titles.count()).select(
        "user_id", "rank", "movie_id", "title", clamp(F.col("prediction")).alias("estimate"))
