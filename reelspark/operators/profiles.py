"""Exploration profiles of a rating log.

Each function takes the ratings table (``user_id, movie_id, rating,
rated_at``) or the ratings joined to the catalogue (plus ``title, genres``)
and returns an ordinary DataFrame.  Group profiles are hash aggregates with
map-side partial aggregation, so a movie holding a large share of the rows
costs no more than any other; global ranks come from
:mod:`reelspark.operators.ranking`.
"""

from __future__ import annotations

import calendar
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.functions.columns import (is_half_star, release_year, known_user_rows,
                                         utc_date, year_matches)
from reelspark.operators.joins import shuffled
from reelspark.operators.ranking import (value_counts, with_average_rank,
                                         with_competition_rank, with_value_ranks,
                                         top_with_ties)
from reelspark.sources.snapshot import materialize

# Genre tags profiled together in the exploration (overlapping substrings).
PROFILE_TAGS = ["Drama", "Film-Noir", "Mystery", "Horror", "Comedy", "Children"]
# Genre tags counted in the dataset quiz.
QUIZ_TAGS = ["Drama", "Comedy", "Thriller", "Romance"]
# The span rating times are meant to lie in, start inclusive, end exclusive (UTC).
SPAN_START = calendar.timegm((1996, 1, 1, 0, 0, 0))
SPAN_END = calendar.timegm((2009, 1, 5, 0, 0, 0))


def _stack(one_row: DataFrame, names: Sequence[str], columns: Sequence[Sequence[str]],
           key: str, out: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per name: ``key`` plus the ``out`` columns."""
    rows = [F.struct(F.lit(name).alias(key), *[F.col(f"`{c}`").alias(o) for c, o in zip(cols, out)])
            for name, cols in zip(names, columns)]
    return one_row.select(F.inline(F.array(*rows)))


def overview(ratings: DataFrame) -> DataFrame:
    """One row: rows, distinct users and movies, rated rows, mean and sample sd."""
    return ratings.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("rating_mean"),
        F.stddev_samp("rating").alias("rating_sd"))


def title_totals(joined: DataFrame) -> DataFrame:
    """Per title (exact text, null one group): the count of rows with a real user and mean rating."""
    return joined.groupBy("title").agg(known_user_rows().alias("total_ratings"),
                                       F.avg("rating").alias("mean_rating"))


def title_profile(joined: DataFrame) -> DataFrame:
    """Per title: total ratings, mean rating and popularity rank (1 + titles rated more)."""
    return with_competition_rank(title_totals(joined), "total_ratings", "popularity_rank")


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id: rows, rated rows, mean, sample sd and first and last rating time."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


def user_totals(ratings: DataFrame) -> DataFrame:
    """Per user: the count of rows with a real user and mean rating."""
    return ratings.groupBy("user_id").agg(known_user_rows().alias("total_ratings"),
                                          F.avg("rating").alias("mean_rating"))


def user_profile(ratings: DataFrame) -> DataFrame:
    """Per user: total ratings, mean and tie-averaged ascending activity rank."""
    return with_average_rank(user_totals(ratings), "total_ratings", "activity_rank")


def genre_profile(joined: DataFrame) -> DataFrame:
    """Per whole genres string: mean, sample sd, count of rows with a real user and rank of the mean."""
    stats = joined.groupBy("genres").agg(
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
        known_user_rows().alias("total_ratings"))
    return with_average_rank(stats, "mean_rating", "mean_rank")


def with_release_year(movies: DataFrame) -> DataFrame:
    """Catalogue with ``year`` taken from the title (computed once per movie)."""
    return movies.withColumn("year", release_year("title"))


def release_year_profile(joined_with_year: DataFrame) -> DataFrame:
    """Per release year (null included): count of rows with a real user and mean rating."""
    return joined_with_year.groupBy("year").agg(known_user_rows().alias("total_ratings"),
                                                F.avg("rating").alias("mean_rating"))


def release_year_trend(joined_with_year: DataFrame) -> DataFrame:
    """Unweighted straight line through the yearly mean ratings, and the volume range."""
    points = (release_year_profile(joined_with_year)
              .where(F.col("year").isNotNull() & F.col("mean_rating").isNotNull()))
    enough = F.count_distinct("year") >= F.lit(2)
    positive = F.when(F.col("total_ratings") > 0, F.col("total_ratings"))
    return points.agg(
        F.count("*").alias("n_years"),
        F.when(enough, F.regr_slope("mean_rating", "year")).alias("slope"),
        F.when(enough, F.regr_intercept("mean_rating", "year")).alias("intercept"),
        F.log10(F.min(positive)).alias("min_log10_total"),
        F.log10(F.max(positive)).alias("max_log10_total"))


def popularity_cohorts(joined: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean and sd of per-title and per-user means for head and tail cohorts (ties kept)."""
    titles = with_value_ranks(title_totals(joined), "total_ratings")
    users = with_value_ranks(user_totals(ratings), "total_ratings")

    def cohort_aggs(prefix: str, cohorts: dict[str, F.Column]) -> list[F.Column]:
        out = []
        for name, member in cohorts.items():
            mean = F.when(member, F.col("mean_rating"))
            out += [F.count_if(member).alias(f"{prefix}{name}_n"),
                    F.avg(mean).alias(f"{prefix}{name}_mean"),
                    F.stddev_samp(mean).alias(f"{prefix}{name}_sd")]
        return out

    def table(df: DataFrame, kind: str, tops: Sequence[int], rest_after: int) -> DataFrame:
        cohorts = {"all": F.lit(True)}
        for n in tops:
            cohorts[f"top_{n}"] = F.col("n_above") < F.lit(n)
        cohorts["rest"] = F.col("n_below") < (F.col("n_total") - F.lit(rest_after))
        wide = df.agg(*cohort_aggs(f"{kind}_", cohorts))
        names = [f"{kind}_{c}" for c in cohorts]
        return _stack(wide, names, [[f"{n}_n", f"{n}_mean", f"{n}_sd"] for n in names], "cohort",
                      ["n_members", "mean_of_means", "sd_of_means"])

    return table(titles, "titles", [100, 1000], 1000).unionByName(
        table(users, "users", [1000], 1000))


def tag_stats(joined: DataFrame, tags: Sequence[str] = PROFILE_TAGS) -> DataFrame:
    """Rows, mean and sd of ratings per genre tag (case-sensitive substring) plus 'ALL'.

    One scan computes every tag: a row may count for several tags.
    """
    members = {t: F.col("genres").contains(F.lit(t)) for t in tags}
    members["ALL"] = F.lit(True)
    aggs = []
    for i, member in enumerate(members.values()):
        value = F.when(member, F.col("rating"))
        aggs += [F.count_if(F.coalesce(member, F.lit(False))).alias(f"t{i}_n"),
                 F.avg(value).alias(f"t{i}_mean"), F.stddev_samp(value).alias(f"t{i}_sd")]
    wide = joined.agg(*aggs)
    return _stack(wide, list(members), [[f"t{i}_n", f"t{i}_mean", f"t{i}_sd"]
                                        for i in range(len(members))],
                  "tag", ["n_rows", "mean_rating", "sd_rating"])


def tag_counts(joined: DataFrame, tags: Sequence[str] = QUIZ_TAGS) -> DataFrame:
    """Rows whose genres contain each requested tag as a literal, case-sensitive substring."""
    wide = joined.agg(*[F.count_if(F.coalesce(F.col("genres").contains(F.lit(t)), F.lit(False)))
                        .alias(f"t{i}") for i, t in enumerate(tags)])
    return _stack(wide, list(tags), [[f"t{i}"] for i in range(len(tags))], "tag", ["n_rows"])


def calendar_profile(ratings: DataFrame) -> DataFrame:
    """Mean rating by UTC calendar year, month and weekday (Sunday 1), in one result."""
    day = utc_date("rated_at")
    parts = F.array(
        F.struct(F.lit("year").alias("grouping"), F.year(day).alias("value")),
        F.struct(F.lit("month").alias("grouping"), F.month(day).alias("value")),
        F.struct(F.lit("weekday").alias("grouping"), F.dayofweek(day).alias("value")))
    exploded = ratings.select(F.inline(parts), "rating")
    return exploded.groupBy("grouping", "value").agg(F.count("*").alias("n_rows"),
                                                     F.avg("rating").alias("mean_rating"))


def rating_frequency(ratings: DataFrame) -> DataFrame:
    """How often each rating value is given (rows with a real user), with its share; all values."""
    counts = ratings.groupBy("rating").agg(known_user_rows().alias("n_given"))
    total = F.sum("n_given").over(Window.partitionBy())
    return counts.withColumn("share", F.try_divide("n_given", total)).orderBy(F.desc("n_given"))


def user_genre_rows(joined: DataFrame, genres: str = "Horror", user_id: int | None = None
                    ) -> DataFrame:
    """One user's rows in exactly one genre combination, with the user's row count and mean.

    The default user is the one (other than 0) with the most rows, ties to the smallest id.
    """
    per_user = joined.groupBy("user_id").agg(F.count("*").alias("user_rows"),
                                             F.avg("rating").alias("user_mean"))
    if user_id is None:
        chosen = (per_user.where(F.col("user_id") != F.lit(0))
                  .orderBy(F.desc("user_rows"), F.asc("user_id")).limit(1))
    else:
        chosen = per_user.where(F.col("user_id") == F.lit(user_id))
    rows = joined.where(F.col("genres") == F.lit(genres))
    return rows.join(F.broadcast(chosen), "user_id").select(
        "user_id", "movie_id", "rating", "rated_at", "title", "genres", "user_rows", "user_mean")


def most_rated_title(joined: DataFrame) -> DataFrame:
    """The title with the most rows with a real user; ties to the smallest title, null last."""
    return (title_totals(joined).orderBy(F.desc("total_ratings"), F.asc_nulls_last("title"))
            .limit(1).select("title", "total_ratings"))


def top_titles(joined: DataFrame, n: int = 100) -> DataFrame:
    return top_with_ties(title_totals(joined), "total_ratings", n, "rank", largest=True)


def bottom_titles(joined: DataFrame, n: int = 10) -> DataFrame:
    return top_with_ties(title_totals(joined), "total_ratings", n, "rank", largest=False)


def long_tail(totals: DataFrame, rank_out: str) -> DataFrame:
    """Tie-averaged ascending rank, position N - rank, and log10 of positive positions."""
    ranked = with_value_ranks(totals, "total_ratings")
    rank = F.col("n_below") + (F.col("n_equal") + F.lit(1)) / F.lit(2.0)
    position = F.col("n_total") - rank
    return (ranked.withColumn(rank_out, rank).withColumn("position", position)
            .withColumn("log10_position",
                        F.when(F.col("position") > 0, F.log10(F.col("position"))))
            .drop("n_equal", "n_below", "n_above", "n_total"))


def title_long_tail(joined: DataFrame) -> DataFrame:
    return long_tail(title_totals(joined).drop("mean_rating"), "avg_rank").select(
        "title", "total_ratings", "avg_rank", "position", "log10_position")


def user_long_tail(ratings: DataFrame) -> DataFrame:
    return long_tail(user_totals(ratings), "activity_rank").select(
        "user_id", "total_ratings", "mean_rating", "activity_rank", "position", "log10_position")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id rated but absent from the catalogue: rows, users, first and last time."""
    orphans = ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))


def shared_titles(movies: DataFrame) -> DataFrame:
    """Non-null titles held by two or more movie ids, with the ids in ascending order."""
    return (movies.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count("movie_id").alias("n_movies"),
                 F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("n_movies") >= 2))


def catalogue_years(movies: DataFrame) -> DataFrame:
    """Release year of each catalogue movie and how many ``(YYYY)`` its title holds."""
    return movies.select("movie_id", release_year("title").alias("year"),
                         year_matches("title").alias("n_years"))


def user_genre_cells(joined: DataFrame, min_rows: int = 4) -> DataFrame:
    """Size and mean of every (genres, user) cell; dense when it has ``min_rows`` rows."""
    return joined.groupBy("genres", "user_id").agg(
        F.count("*").alias("n_rows"), F.avg("rating").alias("mean_rating")).withColumn(
        "dense", F.col("n_rows") >= F.lit(min_rows))


def harsh_active_users(ratings: DataFrame, mean_below: float = 3.0,
                       rank_fraction: float = 0.9) -> DataFrame:
    """Users with mean below ``mean_below`` and activity rank above a fraction of the top rank."""
    totals = user_totals(ratings)
    counts = value_counts(totals, "total_ratings")
    # The largest rank comes from the table of distinct counts, which is small.
    top_rank = counts.agg(F.max(F.col("n_below") + (F.col("n_equal") + 1) / F.lit(2.0))).first()[0]
    ranked = with_average_rank(totals, "total_ratings", "activity_rank")
    if top_rank is None:
        return ranked.where(F.lit(False)).select("user_id", "total_ratings", "mean_rating",
                                                 "activity_rank")
    return (ranked.where((F.col("mean_rating") < F.lit(mean_below))
                         & (F.col("activity_rank") > F.lit(rank_fraction * float(top_rank))))
            .select("user_id", "total_ratings", "mean_rating", "activity_rank"))


def row_checks() -> dict[str, Column]:
    """What a single rating row can break of the source schema."""
    r, t = F.col("rating"), F.col("rated_at")
    in_range = (r >= F.lit(0.5)) & (r <= F.lit(5.0))
    return {
        "null_rating": r.isNull(),
        "rating_out_of_range": r.isNotNull() & ~in_range,
        "rating_off_step": in_range & ~is_half_star(r),
        "null_rated_at": t.isNull(),
        "rated_at_out_of_span": t.isNotNull() & ((t < F.lit(SPAN_START)) | (t >= F.lit(SPAN_END))),
        "user_zero": F.col("user_id") == F.lit(0),
    }


def clean_and_rejected(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest valid row per user and movie, and all other rows with their ``reasons``.

    Ties on time prefer the larger rating.  Values are never repaired.
    """
    known = movies.select("movie_id", F.lit(True).alias("_known")).distinct()
    checks = row_checks() | {"orphan_movie": F.col("_known").isNull()}
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks.items()]))
    marked = ratings.join(known, "movie_id", "left").select("user_id", "movie_id", "rating", "rated_at",
                                                            reasons.alias("reasons"))
    latest_first = Window.partitionBy("user_id", "movie_id").orderBy(F.desc("rated_at"), F.desc("rating"))
    # Both tables read the places, so the rows are shuffled and sorted once.
    valid = materialize(shuffled(marked.where(F.size("reasons") == 0).drop("reasons"), ratings.count(), "user_id", "movie_id")
                        .withColumn("_place", F.row_number().over(latest_first)), "valid_ratings")
    repeated = (valid.where(F.col("_place") > 1).drop("_place")
                .withColumn("reasons", F.array(F.lit("repeated_key"))))
    return (valid.where(F.col("_place") == 1).drop("_place"),
            marked.where(F.size("reasons") > 0).unionByName(repeated))


def quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows of the ratings table breaking each expectation of the source schema.

    One scan: rows are grouped by all four columns (nulls equal) and rolled up
    to (user, movie), so repeated rows and repeated keys fall out of the group
    counts, and every row-level check is summed with its group's weight.
    """
    broken = row_checks()
    rows = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.count("*").alias("_n"))
    weighted = {k: F.sum(F.when(F.coalesce(c, F.lit(False)), F.col("_n")).otherwise(F.lit(0)))
                for k, c in broken.items()}
    keys = rows.groupBy("user_id", "movie_id").agg(
        F.sum("_n").alias("_rows"), F.count("*").alias("_distinct_rows"),
        *[v.alias(k) for k, v in weighted.items()])
    known = movies.select("movie_id", F.lit(True).alias("_known")).distinct()
    keys = keys.join(known, "movie_id", "left")
    wide = keys.agg(
        *[F.sum(k).alias(k) for k in broken],
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("repeated_row"),
        (F.sum("_rows") - F.count("*")).alias("repeated_key"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(F.lit(0)))
        .alias("orphan_movie"))
    checks = ["null_rating", "rating_out_of_range", "rating_off_step", "null_rated_at",
              "rated_at_out_of_span", "repeated_row", "repeated_key", "orphan_movie", "user_zero"]
    typed = wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in checks])
    return _stack(typed, checks, [[c] for c in checks], "check", ["n_rows"])


def rating_histogram(ratings: DataFrame, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal bins centred on multiples of w = range / (bins - 1).

    Bin k holds (k - 0.5)w < x <= (k + 0.5)w; empty bins between the extremes
    are included.  The two extremes are collected first (one small job).
    """
    values = ratings.where(F.col("rating").isNotNull())
    low, high = values.agg(F.min("rating"), F.max("rating")).first()
    spark = ratings.sparkSession
    if low is None:
        return spark.createDataFrame([], "bin_center double, x_min double, x_max double, n long")
    if low == high:
        return values.agg(F.lit(low).alias("bin_center"), F.lit(low).alias("x_min"),
                          F.lit(low).alias("x_max"), F.count("*").alias("n"))
    width = (high - low) / (bins - 1)
    w = F.lit(width)
    k = F.ceil(F.col("rating") / w - F.lit(0.5)).cast("long")
    counts = values.groupBy(k.alias("k")).agg(F.count("*").alias("n"))
    k_low, k_high = math.ceil(low / width - 0.5), math.ceil(high / width - 0.5)
    every = spark.range(k_low, k_high + 1).withColumnRenamed("id", "k")
    return (every.join(counts, "k", "left")
            .select((F.col("k") * w).alias("bin_center"),
                    ((F.col("k") - F.lit(0.5)) * w).alias("x_min"),
                    ((F.col("k") + F.lit(0.5)) * w).alias("x_max"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def cohort_profile(ratings: DataFrame, mean_below: float = 3.0,
                   rank_fraction: float = 0.9) -> DataFrame:
    """The harsh, active cohort against all users: size, activity and ratings.

    One row per population ('all_users', 'cohort'): n_users, total_ratings (the
    count of rows with a real user), mean_activity (per user), mean_of_user_means
    (unweighted) and rating_mean (over the population's non-null ratings).
    """
    users = ratings.groupBy("user_id").agg(
        known_user_rows().alias("total"), F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"), F.avg("rating").alias("user_mean"))
    cohort = harsh_active_users(ratings, mean_below, rank_fraction).select(
        "user_id", F.lit(True).alias("in_cohort"))
    flagged = users.join(cohort, "user_id", "left")
    populations = F.array(F.struct(F.lit("all_users").alias("population"),
                                   F.lit(True).alias("member")),
                          F.struct(F.lit("cohort").alias("population"),
                                   F.coalesce(F.col("in_cohort"), F.lit(False)).alias("member")))
    exploded = flagged.select("*", F.inline(populations)).where("member")
    profile = exploded.groupBy("population").agg(
        F.count("*").alias("n_users"), F.sum("total").alias("total_ratings"),
        F.avg("total").alias("mean_activity"), F.avg("user_mean").alias("mean_of_user_means"),
        (F.sum("rating_sum") / F.sum("n_rated")).alias("rating_mean"))
    names = ratings.sparkSession.createDataFrame([("all_users",), ("cohort",)], "population string")
    return names.join(profile, "population", "left").select(
        "population", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
        F.coalesce("total_ratings", F.lit(0)).cast("long").alias("total_ratings"),
        "mean_activity", "mean_of_user_means", "rating_mean")
