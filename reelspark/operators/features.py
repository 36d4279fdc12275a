"""The five rating features, as an estimator with separate fit and transform.

Features of a row (``movie_mean_rating``, ``user_mean_rating``,
``genre_mean_rating``, ``user_genre_mean``, ``year``) are means of labels
grouped by movie, user, whole genres string and (genres, user) cell, plus the
release year parsed from the title.  ``fit`` learns the statistics from one
table and ``transform`` applies them to any table, so
``fit(t).transform(t)`` reproduces in-sample features (which see the row's
own label) while ``fit(train).transform(other)`` gives leak-free ones.

Plan shape: movies and genres strings are few, so their statistics come from a
small table and are attached by broadcast.  Users and their cells are many; rows
are shuffled once, by user, and both are aggregated there.  So a user's rows, at most
about one for each movie, share a task, and those of a popular movie never do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.columns import release_year
from reelspark.operators.joins import join_by_key, shuffled
from reelspark.sources.snapshot import materialize

FEATURES = ["movie_mean_rating", "user_mean_rating", "genre_mean_rating", "user_genre_mean",
            "year"]
OUTPUT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "genres"] + FEATURES


@dataclass
class RatingFeatureModel:
    """Statistics learned by :class:`RatingFeatures`; all are DataFrames keyed by their key."""

    movie_stats: DataFrame   # movie_id, movie_mean_rating, movie_rows
    user_stats: DataFrame    # user_id, user_mean_rating, user_rows
    genre_stats: DataFrame   # genres, genre_mean_rating, genre_rows
    cell_stats: DataFrame    # genres, user_id, cell_rows, cell_mean, first_fallback,
    #                          user_mean_rating, genre_mean_rating
    min_cell_rows: int
    global_mean: float | Column | None
    sizes: dict[str, int] = field(default_factory=dict)  # row counts of materialized tables

    def transform(self, rows: DataFrame, fallback: str = "first", unseen: str = "null",
                  dense_needs_mean: bool = False, counts: bool = False) -> DataFrame:
        """Attach the five features to ``rows`` (which carry ``user_id, movie_id, title, genres``).

        ``fallback``: for a cell with fewer than ``min_cell_rows`` rows, 'first' uses
        (user mean + movie mean) / 2 of the cell's row with the smallest movie id in
        the fitted table, 'row' uses the row's own two means.  ``unseen='global'``
        replaces a missing movie, user or genre mean by the fitted global mean.
        ``dense_needs_mean`` also sends dense cells without any non-null rating to the
        fallback.  ``counts`` adds ``cell_rows``: how many fitted rows the row's user has in its genres (null: none).
        """
        if fallback not in ("first", "row"):
            raise ValueError("fallback must be 'first' or 'row'")
        if "year" not in rows.columns:
            rows = rows.withColumn("year", release_year("title"))
        size = self.sizes.get
        out = join_by_key(rows, self.movie_stats, ["movie_id"], weight="movie_rows",
                          table_rows=size("movie"))
        if unseen == "global":
            cells = self.cell_stats.drop("user_mean_rating", "genre_mean_rating")
            out = join_by_key(out, self.user_stats, ["user_id"], weight="user_rows",
                              table_rows=size("user"))
            out = join_by_key(out, self.genre_stats, ["genres"], weight="genre_rows",
                              table_rows=size("genre"))
            out = join_by_key(out, cells, ["genres", "user_id"], weight="cell_rows",
                              table_rows=size("cell"))
            g = F.lit(self.global_mean).cast("double")
            for c in ["movie_mean_rating", "user_mean_rating", "genre_mean_rating"]:
                out = out.withColumn(c, F.coalesce(F.col(c), g))
        else:
            out = join_by_key(out, self.cell_stats, ["genres", "user_id"], weight="cell_rows",
                              table_rows=size("cell"))
        own = (F.col("user_mean_rating") + F.col("movie_mean_rating")) / F.lit(2.0)
        dense = F.col("cell_rows") >= F.lit(self.min_cell_rows)
        if dense_needs_mean:
            dense = dense & F.col("cell_mean").isNotNull()
        sparse_value = own if fallback == "row" else F.when(
            F.col("cell_rows").isNotNull(), F.col("first_fallback")).otherwise(own)
        value = F.when(F.coalesce(dense, F.lit(False)), F.col("cell_mean")).otherwise(sparse_value)
        out = out.withColumn("user_genre_mean", value)
        keep = [c for c in rows.columns if c not in FEATURES] + FEATURES
        return out.select(*keep, *(["cell_rows"] if counts else []))

    def unseen(self, rows: DataFrame, counts: bool = False) -> DataFrame:
        """Features of rows that the statistics were not learned from; missing means are the global one."""
        return self.transform(rows, fallback="row", unseen="global", dense_needs_mean=True, counts=counts)


class RatingFeatures:
    """Learns the statistics behind the five rating features from a labelled table.

    Input columns: ``user_id, movie_id, rating, genres``.  Means skip null
    ratings; cell sizes count every row, null ratings and repeats included.
    The fitted statistics are written once to the shared warehouse (like a
    model's state), so every later transform reads them instead of
    re-aggregating the labelled table.
    """

    def __init__(self, min_cell_rows: int = 4, with_global_mean: bool = False,
                 materialize: bool = True, write_cells: bool = True):
        self.min_cell_rows = min_cell_rows
        self.with_global_mean = with_global_mean
        self.materialize = materialize
        #: False where the caller writes the statistics of cells, by far the largest table.
        self.write_cells = materialize and write_cells

    def fit(self, labelled: DataFrame) -> RatingFeatureModel:
        keep = materialize if self.materialize else (lambda df, name: df)
        movies, genres = movie_and_genre_totals(labelled, keep)
        movie_stats = keep(movies.select("movie_id", mean_of("movie").alias("movie_mean_rating"), "movie_rows"), "movie_stats")
        genre_stats = keep(genres.select("genres", mean_of("genre").alias("genre_mean_rating"), "genre_rows"), "genre_stats")
        sizes = {"movie": movie_stats.count(), "genre": genre_stats.count()} if self.materialize else {}
        n_rows = genre_stats.agg(F.sum("genre_rows")).first()[0] if self.materialize else None
        cells = shuffled(labelled.select("user_id", "movie_id", "genres", "rating"), n_rows, "user_id").groupBy("genres", "user_id").agg(
            *totals("cell"), F.min("movie_id").alias("first_movie"))
        user = Window.partitionBy("user_id")
        cells = cells.withColumn("user_mean_rating", F.sum("cell_sum").over(user) / F.sum("cell_rated").over(user))
        first = movie_stats.select(F.col("movie_id").alias("first_movie"), F.col("movie_mean_rating").alias("first_movie_mean"),
                                   "movie_rows")
        enriched = join_by_key(cells, genre_stats, ["genres"], weight="genre_rows", table_rows=sizes.get("genre"))
        enriched = join_by_key(enriched, first, ["first_movie"], weight="movie_rows", table_rows=sizes.get("movie"))
        cell_stats = enriched.select(
            "genres", "user_id", "cell_rows", mean_of("cell").alias("cell_mean"),
            ((F.col("user_mean_rating") + F.col("first_movie_mean")) / F.lit(2.0)).alias("first_fallback"),
            "user_mean_rating", "genre_mean_rating")
        if self.write_cells:
            cell_stats = keep(cell_stats, "cell_stats")
            sizes["cell"] = cell_stats.count()
        global_mean = None
        if self.with_global_mean:
            global_mean = movies.agg(F.sum("movie_sum") / F.sum("movie_rated")).first()[0]
        return RatingFeatureModel(movie_stats, user_stats(cell_stats), genre_stats, cell_stats,
                                  self.min_cell_rows, global_mean, sizes)


def user_stats(cell_stats: DataFrame) -> DataFrame:
    """Mean and rows of each user, from the statistics of the user's cells."""
    return cell_stats.groupBy("user_id").agg(F.first("user_mean_rating").alias("user_mean_rating"), F.sum("cell_rows").alias("user_rows"))


def totals(name: str) -> list[Column]:
    """Aggregates ``<name>_rows``, ``_rated`` and ``_sum``: rows, ratings and the sum of these."""
    return [F.count("*").alias(f"{name}_rows"), F.count("rating").alias(f"{name}_rated"), F.sum("rating").alias(f"{name}_sum")]


def mean_of(name: str) -> Column:
    return F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_rated"))


def movie_and_genre_totals(rows: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = materialize) -> tuple[DataFrame, DataFrame]:
    """The :func:`totals` of each movie and of each genres string, from one pass over the rows."""
    both = keep(rows.groupBy("movie_id", "genres").agg(*totals("part")), "movie_totals")
    return tuple(both.groupBy(key).agg(*[F.sum(f"part_{c}").alias(f"{name}_{c}") for c in ("rows", "rated", "sum")])
                 for key, name in (("movie_id", "movie"), ("genres", "genre")))


def with_group_totals(rows: DataFrame) -> DataFrame:
    """Rows with the :func:`totals` of their movie, genres string, user and cell, and ``first_movie_mean``: the
    mean of the cell's smallest movie id.  ``title`` is replaced by ``year``."""
    movies, genres = movie_and_genre_totals(rows)
    n_rows = genres.agg(F.sum("genre_rows")).first()[0]
    out = shuffled(rows.withColumn("year", release_year("title")).drop("title"), n_rows, "user_id")
    out = join_by_key(out, movies, ["movie_id"], weight="movie_rows", table_rows=movies.count())
    cell, user = Window.partitionBy("user_id", "genres"), Window.partitionBy("user_id")
    out = out.withColumns(
        {"cell_rows": F.count("*").over(cell), "cell_rated": F.count("rating").over(cell), "cell_sum": F.sum("rating").over(cell),
         "first_movie_mean": F.min(F.struct("movie_id", mean_of("movie").alias("mean"))).over(cell)["mean"]})
    out = out.withColumns({"user_rows": F.count("*").over(user), "user_rated": F.count("rating").over(user),
                           "user_sum": F.sum("rating").over(user)})
    return join_by_key(out, genres, ["genres"], weight="genre_rows", table_rows=genres.count())


def leave_one_out_features(rows: DataFrame, min_cell_rows: int = 4) -> DataFrame:
    """The five features of every row from all rows but itself, so that no label leaks into its own features.

    ``rows`` has ``user_id, movie_id, rating, title, genres`` with a rating in each.  Sums and counts
    of each group are kept, and a row takes itself out of them.  A mean without other rows is
    that of all other rows.  The user-by-genre mean needs ``min_cell_rows`` other rows, else it is
    the mean of the row's user and movie means.
    """
    all_rows, all_sum = rows.agg(F.count("*"), F.sum("rating")).first()
    return with_group_totals(rows).withColumns(means_of_others(F.lit(all_rows), F.lit(all_sum), min_cell_rows)).select(
        "user_id", "movie_id", "rating", *FEATURES)


def means_of_others(all_rows: Column, all_sum: Column, min_cell_rows: int) -> dict[str, Column]:
    """The features but the year from the totals of a row's groups and of all rows, without the row's own rating."""
    def others(count: Column, total: Column, least: int = 1) -> Column:
        return F.when(count > least, (total - F.col("rating")) / (count - 1))

    rest = others(all_rows, all_sum)
    means = {f"{name}_mean_rating": F.coalesce(others(F.col(f"{name}_rows"), F.col(f"{name}_sum")), rest)
             for name in ("movie", "user", "genre")}
    return means | {"user_genre_mean": F.coalesce(
        others(F.col("cell_rows"), F.col("cell_sum"), min_cell_rows),
        (means["user_mean_rating"] + means["movie_mean_rating"]) / F.lit(2.0))}


def means_of_all(fallback: str, min_cell_rows: int) -> dict[str, Column]:
    """The features but the year from the totals of a row's groups, its own rating included."""
    means = {f"{name}_mean_rating": mean_of(name) for name in ("movie", "user", "genre")}
    other = F.col("first_movie_mean") if fallback == "first" else means["movie_mean_rating"]
    return means | {"user_genre_mean": F.when(F.col("cell_rows") >= min_cell_rows, mean_of("cell")).otherwise(
        (means["user_mean_rating"] + other) / F.lit(2.0))}


def in_sample_features(joined: DataFrame, fallback: str = "first", min_cell_rows: int = 4, counts: bool = False) -> DataFrame:
    """Features of every joined row from that same table's labels, as ``fit(joined).transform(joined)`` gives them.

    Other columns of ``joined`` than the title are kept.  ``counts`` adds ``cell_rows``: how many rows the user has in the genres.
    """
    if fallback not in ("first", "row"):
        raise ValueError("fallback must be 'first' or 'row'")
    kept = [c for c in joined.columns if c not in ("title", *OUTPUT_COLUMNS)]
    return with_group_totals(joined).withColumns(means_of_all(fallback, min_cell_rows)).select(
        *OUTPUT_COLUMNS, *kept, *(["cell_rows"] if counts else []))
