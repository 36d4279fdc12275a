"""Feature and model queries on the in-sample featured table.

The featured table (every joined rating with its five features from that
same table's labels) is built once per input and persisted as a snapshot;
the model queries read it back, so their lineage starts at a Parquet scan.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.functions.columns import clamp
from reelspark.operators import diagnostics
from reelspark.operators.evaluation import blend_search, leaderboard, score_table
from reelspark.operators.features import FEATURES, OUTPUT_COLUMNS, RatingFeatures, in_sample_features
from reelspark.operators.regression import LinearFit, fit_linear
from reelspark.plans import inputs
from reelspark.sources.snapshot import load_or_build
from reelspark.sources.tables import table_location

REDUCED = ["movie_mean_rating", "user_mean_rating", "genre_mean_rating", "year"]


def featured_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-sample featured table, built and written once per input, then reused."""
    paths = [table_location(data_dir, "ratings"), table_location(data_dir, "movies")]
    tables, _ = load_or_build(
        spark, "featured_in_sample", paths,
        lambda: {"featured": in_sample_features(inputs.joined(spark, data_dir), "first", counts=True)},
        ["featured"])
    return tables["featured"]


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """T: featured rows with a non-null rating."""
    return featured_table(spark, data_dir).where(F.col("rating").isNotNull())


def regression(t: DataFrame, features=FEATURES) -> LinearFit:
    fit, _ = fit_linear(t, "rating", features)
    return fit


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    t = labelled(spark, data_dir)
    fit = regression(t)
    return t.withColumn("estimate", fit.prediction())


def rating_features_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five features from the table's own labels, first-row fallback; written as a table."""
    return featured_table(spark, data_dir).select(*OUTPUT_COLUMNS)


def rating_features_row_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five in-sample features with the plain per-row fallback for sparse cells."""
    return in_sample_features(inputs.joined(spark, data_dir), "row")


def features_from_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free features: statistics learned on the ratings applied to new feed rows."""
    reference = inputs.joined(spark, data_dir)
    model = RatingFeatures(with_global_mean=True).fit(reference)
    feed = inputs.table(spark, data_dir, "rating_feed").join(
        inputs.movies(spark, data_dir).select("movie_id", "title", "genres"), "movie_id", "left")
    return model.unseen(feed).select("event_id", "arrival_time", *FEATURES)


def baseline_rmse_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the overall mean, the user mean and the movie mean on their own rows."""
    t = labelled(spark, data_dir)
    mean = t.agg(F.avg("rating")).first()[0]
    return score_table(t, "rating", {
        "just_the_average": F.lit(mean).cast("double"),
        "user_mean": F.col("user_mean_rating"),
        "movie_mean": F.col("movie_mean_rating")})


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of 19 movie/user mean blends on aligned rows, and the best weight."""
    return blend_search(labelled(spark, data_dir))


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficient table with standard errors, t and p values."""
    return regression(labelled(spark, data_dir)).table(spark)


def term_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient times the feature's mean per term, plus the intercept, and their total."""
    t = labelled(spark, data_dir)
    fit, row = fit_linear(t, "rating", FEATURES,
                          extra=[F.avg(f).alias(f"_avg_{f}") for f in FEATURES])
    rows = [("intercept", fit.intercept, None, fit.intercept)]
    for f in FEATURES:
        coef, mean = fit.coefficients.get(f), row[f"_avg_{f}"]
        contrib = coef * mean if coef is not None and mean is not None else None
        rows.append((f, coef, mean, contrib))
    total = sum(r[3] for r in rows if r[3] is not None)
    return spark.createDataFrame(
        [(term, c, m, x, total) for term, c, m, x in rows],
        "term string, coefficient double, feature_mean double, contribution double, total double")


def regression_rmse_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the regression before and after clamping to 0.5..5."""
    t = labelled(spark, data_dir)
    p = regression(t).prediction()
    return score_table(t, "rating", {"linear_regression": p, "linear_regression_limited": clamp(p)})


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row estimate and residual of the regression."""
    return scored(spark, data_dir).select(
        "user_id", "movie_id", "rated_at", "rating", "estimate",
        (F.col("rating") - F.col("estimate")).alias("residual"))


def additive_model(t: DataFrame, features=FEATURES):
    """Gaussian GLM with identity link and linear terms (MLlib IRLS), over complete rows."""
    complete = t.dropna(subset=list(features) + ["rating"])
    assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(complete)
    glm = GeneralizedLinearRegression(family="gaussian", link="identity", featuresCol="_x",
                                      labelCol="rating", maxIter=25, regParam=0.0)
    return glm.fit(assembled)


def additive_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the Gaussian additive model and its in-sample RMSE."""
    t = labelled(spark, data_dir)
    model = additive_model(t)
    coefs = [float(c) for c in model.coefficients]
    pred = F.lit(float(model.intercept))
    for f, c in zip(FEATURES, coefs):
        pred = pred + F.lit(c) * F.col(f)
    score = score_table(t, "rating", {"rmse": pred}).first()
    rows = [("intercept", float(model.intercept))] + list(zip(FEATURES, coefs)) + [
        ("rmse", score["rmse"])]
    return spark.createDataFrame(rows, "term string, estimate double")


def leaderboard_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven predictors scored on the rows whose labels built the features."""
    t = labelled(spark, data_dir)
    return leaderboard(t, t)


def ablation_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full regression against the refit without the user-genre feature, unclamped."""
    t = labelled(spark, data_dir)
    full, reduced = regression(t), regression(t, REDUCED)
    return score_table(t, "rating", {"full": full.prediction(),
                                     "without_user_genre": reduced.prediction()}, key="model")


def calibration_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean regression estimate per true rating value."""
    return diagnostics.calibration(scored(spark, data_dir))


def estimate_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of the regression estimate per true rating value."""
    return diagnostics.box_stats(scored(spark, data_dir))


def truncated_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean truncated squared error by activity rank, movie mean, user mean and genre rank."""
    return diagnostics.truncated_error(scored(spark, data_dir))
