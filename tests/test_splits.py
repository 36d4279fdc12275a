"""Split laws: exact quotas, determinism, no cold start, snapshot reuse and rebuild."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelspark.operators.split import (HASH_COLUMNS, cut_points, stratified_holdout, stratum_of)
from reelspark.operators.evaluation import blend_search
from reelspark.plans import splits
from reelspark.sources import snapshot
from tests.support import data_dir


def _nulls_first(t):
    return tuple((x is not None, x if x is not None else 0) for x in t)


def _quotas(df, fraction):
    cuts = cut_points(df)
    sizes = df.where(F.col("rating").isNotNull()).groupBy(stratum_of("rating", cuts).alias("s")) \
        .count().collect()
    return {r.s: math.ceil(r["count"] * fraction - 1e-12) for r in sizes}, cuts


@pytest.mark.parametrize("fraction", [0.1, 0.2])
def test_holdout_meets_quotas_and_is_deterministic(spark, fraction):
    ratings = spark.read.parquet(data_dir("odd") + "/ratings.parquet")
    want, cuts = _quotas(ratings, fraction)
    flagged = stratified_holdout(ratings, fraction, seed=2)
    got = {r.s: r.n for r in flagged.where("held").groupBy(
        stratum_of("rating", cuts).alias("s")).agg(F.count("*").alias("n")).collect()}
    assert got == want
    assert flagged.count() == ratings.count()
    assert flagged.where(F.col("held") & F.col("rating").isNull()).count() == 0
    again = stratified_holdout(ratings.repartition(3), fraction, seed=2)
    key = HASH_COLUMNS + ["held"]
    a = sorted((tuple(r) for r in flagged.select(*key).collect()), key=_nulls_first)
    b = sorted((tuple(r) for r in again.select(*key).collect()), key=_nulls_first)
    assert a == b


def test_holdout_equals_plain_window_ranking(spark):
    ratings = spark.read.parquet(data_dir("sf0.01") + "/ratings.parquet")
    cuts = cut_points(ratings)
    h = F.xxhash64(F.lit(2), *[F.col(c) for c in HASH_COLUMNS])
    order = [h] + [F.col(c).asc_nulls_first() for c in HASH_COLUMNS]
    s = stratum_of("rating", cuts)
    w = Window.partitionBy(s).orderBy(*order)
    n = F.count("*").over(Window.partitionBy(s))
    plain = ratings.withColumn("held", s.isNotNull() & (F.row_number().over(w) <= F.ceil(n / 10)))
    fast = stratified_holdout(ratings, 0.1, seed=2)
    a = sorted(tuple(r) for r in plain.select(*HASH_COLUMNS, "held").collect())
    b = sorted(tuple(r) for r in fast.select(*HASH_COLUMNS, "held").collect())
    assert a == b


def test_outer_split_laws(spark):
    folder = data_dir("sf0.01")
    split = splits.holdout_split_build(spark, folder)
    joined = splits.inputs.joined(spark, folder)
    assert split.count() == joined.count()
    assert split.drop("part").exceptAll(joined.select(*splits.SPLIT_COLUMNS)).count() == 0
    dev = split.where("part = 'development'")
    val = split.where("part = 'validation'")
    for key in ["user_id", "movie_id"]:
        assert val.select(key).join(dev.select(key).distinct(), key, "left_anti").count() == 0
    candidates = stratified_holdout(joined.select(*splits.SPLIT_COLUMNS), 0.1, seed=1).where("held")
    assert val.count() <= candidates.count()


def test_snapshot_reused_and_incomplete_attempt_rebuilt(spark, tmp_path):
    previous = spark.conf.get("reelspark.warehouse", None)
    spark.conf.set("reelspark.warehouse", str(tmp_path))
    try:
        folder = data_dir("sf0.001")
        first = splits.split_snapshot_restart(spark, folder).collect()
        _, reused = splits.outer_split(spark, folder)
        assert reused
        second = splits.split_snapshot_restart(spark, folder).collect()
        assert sorted(first) == sorted(second)
        total = sum(r.n_rows for r in first)
        assert total == spark.read.parquet(folder + "/ratings.parquet").count()
        # An attempt that wrote data but no completion marker is never trusted.
        base = snapshot.snapshot_base(spark, "holdout_split", splits._sources(folder))
        fresh_name = "zzz-incomplete"
        spark.range(3).write.parquet(f"{base}/{fresh_name}/split")
        assert not snapshot.complete_attempt(spark, base).endswith(fresh_name)
        other = str(tmp_path / "second")
        spark.conf.set("reelspark.warehouse", other)
        b2 = snapshot.snapshot_base(spark, "holdout_split", splits._sources(folder))
        spark.range(3).write.parquet(f"{b2}/00-partial/split")
        assert snapshot.complete_attempt(spark, b2) is None
        rebuilt = splits.split_snapshot_restart(spark, folder).collect()
        assert sorted(rebuilt) == sorted(first)
    finally:
        if previous is None:
            spark.conf.unset("reelspark.warehouse")
        else:
            spark.conf.set("reelspark.warehouse", previous)


def test_holdout_leaderboard_laws(spark):
    folder = data_dir("sf0.01")
    board = {r.method: r for r in splits.holdout_leaderboard(spark, folder).collect()}
    assert set(board) == {"just_the_average", "user_mean", "movie_mean", "movie_user_blend",
                          "linear_regression", "linear_regression_limited", "additive_model"}
    inner = splits.inner_split(spark, folder)
    test_rows = inner.where(F.col("held").cast("boolean") & F.col("rating").isNotNull()).count()
    assert board["just_the_average"].n_scored == test_rows
    # The blend takes the weight that is best on the training rows.
    train, test = splits._train_test(spark, folder)
    weight = blend_search(train).where("is_best").first().beta
    scored = blend_search(test, weights=[weight]).first()
    assert abs(board["movie_user_blend"].rmse - scored.rmse) < 1e-12
    assert board["linear_regression_limited"].rmse <= board["linear_regression"].rmse + 1e-12
    assert board["additive_model"].rmse == board["linear_regression"].rmse
    run = splits.model_leaderboard_run(spark, folder).collect()
    stages = {(r.stage, r.method) for r in run}
    assert ("validation", "linear_regression_limited") in stages
    assert ("validation_leak_free", "linear_regression_limited") in stages


def test_repair_joins_only_the_candidates(spark):
    from reelspark.operators.split import cold_start_repair
    rows = [(1, 1, True), (1, 2, False), (2, 2, True), (3, 3, True), (3, 2, False), (4, 1, False)]
    out = cold_start_repair(spark.createDataFrame(rows, "user_id long, movie_id long, held boolean"))
    assert {(r.user_id, r.movie_id): r.part for r in out.collect()} == {
        (1, 1): "validation", (1, 2): "development", (2, 2): "development", (3, 3): "development",
        (3, 2): "development", (4, 1): "development"}
    kept = out.where("part = 'development' AND user_id = 4")._jdf.queryExecution().optimizedPlan().toString()
    assert kept.count("Join") == 2


def test_inner_split_is_not_sorted_into_folders(spark):
    inner = splits.inner_split(spark, data_dir("sf0.001"))
    assert not [f for f in inner.inputFiles() if "held=" in f]


def test_validation_rows_meet_the_means_without_titles(spark):
    rows = splits._leak_free_validation(spark, data_dir("sf0.001"))
    assert "title" not in rows.columns and rows.where("year IS NOT NULL").count() > 0


def test_inner_split_keeps_what_models_read(spark):
    assert set(splits.inner_split(spark, data_dir("sf0.001")).columns) == {"user_id", "movie_id", "rating", "held", *splits.FEATURES}
