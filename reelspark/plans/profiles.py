"""Exploration queries over the ratings table and its catalogue join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.operators import profiles as P
from reelspark.plans import inputs
from reelspark.sources.snapshot import materialize


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and movies, rated rows, mean and sample sd of the rating."""
    return P.overview(inputs.ratings(spark, data_dir))


def title_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title text, most rated first: count of rows with a real user, mean rating and popularity rank."""
    return P.title_profile(inputs.joined(spark, data_dir)).select(
        "title", "total_ratings", "mean_rating", "popularity_rank").orderBy("popularity_rank", "title")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie id: rows, rated rows, mean, sd, first and last rating time."""
    return P.movie_stats(inputs.ratings(spark, data_dir))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, most active first: count of rows with a real user, mean and tie-averaged activity rank."""
    return P.user_profile(inputs.ratings(spark, data_dir)).select(
        "user_id", "total_ratings", "mean_rating", "activity_rank").orderBy(F.desc("activity_rank"), "user_id")


def genre_combo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whole genres string, best mean first: mean, sd, count of rows with a real user and rank of the mean."""
    return P.genre_profile(inputs.joined(spark, data_dir)).select(
        "genres", "mean_rating", "sd_rating", "total_ratings", "mean_rank").orderBy(F.desc("mean_rating"), "genres")


def release_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year parsed from the title: count of rows with a real user and mean rating."""
    return P.release_year_profile(inputs.joined_with_year(spark, data_dir))


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted least-squares line through yearly means, with the yearly volume range."""
    return P.release_year_trend(inputs.joined_with_year(spark, data_dir))


def popularity_cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of per-title and per-user means for head and tail cohorts."""
    return P.popularity_cohorts(inputs.joined(spark, data_dir), inputs.ratings(spark, data_dir))


def genre_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sd of ratings for six overlapping genre tags and for all rows."""
    return P.tag_stats(inputs.joined(spark, data_dir))


def genre_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose genres mention each of the quiz's four tags."""
    return P.tag_counts(inputs.joined(spark, data_dir))


def rating_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by UTC year, month and weekday of the rating time."""
    return P.calendar_profile(inputs.ratings(spark, data_dir))


def rating_value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value is given, most frequent first, all values."""
    return P.rating_frequency(inputs.ratings(spark, data_dir))


def user_genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most active user's rows in exactly the 'Horror' combination, with their totals."""
    return P.user_genre_rows(inputs.joined(spark, data_dir))


def most_rated_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most rated title."""
    return P.most_rated_title(inputs.joined(spark, data_dir))


def top_titles_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most rated titles, boundary ties kept."""
    return P.top_titles(inputs.joined(spark, data_dir), 100).select(
        "title", "total_ratings", "mean_rating", "rank")


def bottom_titles_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 least rated titles, boundary ties kept."""
    return P.bottom_titles(inputs.joined(spark, data_dir), 10).select(
        "title", "total_ratings", "mean_rating", "rank")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of all non-null ratings over the observed range."""
    return P.rating_histogram(inputs.ratings(spark, data_dir))


def title_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title rating counts against popularity position, with log10 position."""
    return P.title_long_tail(inputs.joined(spark, data_dir))


def user_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """User activity against popularity position, with the user mean for the scatter."""
    return P.user_long_tail(inputs.ratings(spark, data_dir))


def quiz_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset quiz in one row: shape, counts, tag counts and the most rated title."""
    joined = inputs.joined(spark, data_dir)
    tags = {t: F.count_if(F.coalesce(F.col("genres").contains(F.lit(t)), F.lit(False)))
            for t in P.QUIZ_TAGS}
    counts = joined.agg(
        F.count("*").alias("n_rows"), F.lit(len(joined.columns)).cast("int").alias("n_columns"),
        F.count_if(F.col("rating") == 0).alias("n_zero"),
        F.count_if(F.col("rating") == 3).alias("n_three"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct("user_id").alias("n_users"),
        *[c.alias(f"n_{t.lower()}") for t, c in tags.items()])
    top = P.most_rated_title(joined).first()
    title, count = (top["title"], top["total_ratings"]) if top else (None, None)
    return counts.select("*", F.lit(title).cast("string").alias("top_title"),
                         F.lit(count).cast("long").alias("top_title_count"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie id rated but missing from the catalogue."""
    return P.orphan_ratings(inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by more than one movie id."""
    return P.shared_titles(inputs.movies(spark, data_dir))


def catalogue_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year per catalogue movie and the number of years in its title."""
    return P.catalogue_years(inputs.movies(spark, data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of ratings rows breaking each expectation of the source schema."""
    return P.quality_report(inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir))


def user_genre_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean and density of every (genres, user) cell."""
    return P.user_genre_cells(inputs.joined(spark, data_dir)).select(
        "genres", "user_id", "n_rows", "mean_rating", "dense")


def harsh_active_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with mean below 3.0 and activity rank above 0.9 of the top rank."""
    return P.harsh_active_users(inputs.ratings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct users, movies and pairs.

    A requested relative standard error of 0.75% selects 2^15 registers, whose
    actual error is about 0.57%, so a 2% bound holds far beyond two standard errors.
    """
    r = inputs.ratings(spark, data_dir)
    rsd = 0.0075
    return r.agg(F.approx_count_distinct("user_id", rsd).alias("n_users"),
                 F.approx_count_distinct("movie_id", rsd).alias("n_movies"),
                 F.approx_count_distinct(F.struct("user_id", "movie_id"), rsd).alias("n_pairs"))


def approx_genre_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genres string: exact count and approximate quartiles (rank error 1/10000)."""
    j = inputs.joined(spark, data_dir).where(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], 10000)
    return j.groupBy("genres").agg(F.count("*").alias("n"), q.alias("q")).select(
        "genres", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles drawing at least 1% of all joined rows, from a mergeable heavy-hitter summary."""
    from reelspark.operators.sketches import heavy_hitters
    return heavy_hitters(inputs.joined(spark, data_dir), "title", 0.01)


def smoothed_trend_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spline trends with 95% bands at 80 points: title mean by log10 popularity, user mean
    by activity rank, genre mean by its rank, and regression estimate by true rating."""
    from reelspark.operators.charts import curves_table, log10_column, smooth_curve
    from reelspark.plans.modelling import scored
    joined = inputs.joined(spark, data_dir)
    # A curve reads its points twice, so they are written once instead of being made from all ratings again.
    titles = materialize(P.title_totals(joined), "title_points").withColumn("log10_total", log10_column("total_ratings"))
    users = materialize(P.user_profile(inputs.ratings(spark, data_dir)).select("activity_rank", "mean_rating"), "user_points")
    genres = materialize(P.genre_profile(joined).select("mean_rank", "mean_rating"), "genre_points")
    estimates = scored(spark, data_dir)
    return curves_table(spark, {
        "title_mean_by_log10_popularity": smooth_curve(titles, "log10_total", "mean_rating"),
        "user_mean_by_activity_rank": smooth_curve(users, "activity_rank", "mean_rating"),
        "genre_mean_by_rank": smooth_curve(genres, "mean_rank", "mean_rating"),
        "estimate_by_rating": smooth_curve(estimates, "rating", "estimate"),
    })


def exploration_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration section in one run: every profile and chart table is written under a
    fresh run folder; returns one row per table with its row count and location."""
    from reelspark.plans.ingest import rating_catalogue_join
    from reelspark.session import run_path
    base = run_path(spark, "exploration")
    joined = rating_catalogue_join(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    movies = inputs.movies(spark, data_dir)
    with_year = joined.join(P.with_release_year(movies).select("movie_id", "year"), "movie_id",
                            "left")
    sections = {
        "overview": P.overview(ratings),
        "title_profile": P.title_profile(joined),
        "user_profile": P.user_profile(ratings),
        "genre_profile": P.genre_profile(joined),
        "release_year_profile": P.release_year_profile(with_year),
        "release_year_trend": P.release_year_trend(with_year),
        "calendar_profile": P.calendar_profile(ratings),
        "popularity_cohorts": P.popularity_cohorts(joined, ratings),
        "genre_tag_stats": P.tag_stats(joined),
        "rating_frequency": P.rating_frequency(ratings),
        "top_titles": P.top_titles(joined, 100),
        "bottom_titles": P.bottom_titles(joined, 10),
        "title_long_tail": P.title_long_tail(joined),
        "user_long_tail": P.user_long_tail(ratings),
        "harsh_active_users": P.harsh_active_users(ratings),
        "rating_histogram": P.rating_histogram(ratings),
        "user_genre_rows": P.user_genre_rows(joined),
    }
    out = []
    for name, df in sections.items():
        path = f"{base}/{name}"
        df.write.parquet(path)
        out.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(out, "section string, n_rows long, location string")


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, activity and ratings of the harsh, active cohort against all users."""
    return P.cohort_profile(inputs.ratings(spark, data_dir))
