"""Inputs at the edge of what the jobs accept: other table layouts, odd text, missing ratings."""

import pytest
from pyspark.sql import functions as F

from reelspark.operators import evaluation, profiles, split
from reelspark.plans import feed
from reelspark.sources.lines import parse_movie_lines, parse_rating_lines
from reelspark.sources.store import VersionedTable
from tests.support import data_dir


@pytest.mark.parametrize("query", [feed.feed_dedup_append, feed.feed_merge_into_ratings])
def test_feed_in_part_files_equals_one_file(spark, tmp_path, query):
    for name in ("rating_feed", "movies", "ratings"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    parts, whole = query(spark, str(tmp_path)), query(spark, data_dir("sf0.001"))
    assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()


def test_only_one_trailing_carriage_return_is_dropped(spark):
    rows = ["1::2::4::5", "1::2::4::5\r", "1::2::4::5\r\r", "1::2\r::4::5", "1\n::2::4::5"]
    lines = spark.createDataFrame([(i, "f", line) for i, line in enumerate(rows)],
                                  "line_id long, source_file string, line string")
    assert [r.accepted for r in parse_rating_lines(lines).orderBy("line_id").collect()] == [
        True, True, False, False, False]
    movies = lines.limit(0).union(spark.createDataFrame([(0, "f", "12\r::Title::Drama"), (1, "f", "12::Title::Drama\r")]))
    assert [(r.accepted, r.genres) for r in parse_movie_lines(movies).orderBy("line_id").collect()] == [
        (False, "Drama"), (True, "Drama")]


def test_any_tag_can_be_counted(spark):
    rows = spark.createDataFrame([("Children's|Drama",), ("Drama",)], "genres string")
    assert {r.tag: r.n_rows for r in profiles.tag_counts(rows, ["Children's", "Drama"]).collect()} == {
        "Children's": 1, "Drama": 2}


def test_tables_without_ratings_or_known_users(spark):
    none = spark.createDataFrame([(0, 1, None)], "user_id long, movie_id long, rating double")
    assert split.strata_table(none).columns == ["stratum", "lower", "upper", "n", "quota_10", "quota_20"]
    assert split.strata_table(none).count() == 0
    assert [r.share for r in profiles.rating_frequency(none.fillna(4.0)).collect()] == [None]


def test_blend_is_chosen_on_train(spark):
    rows = spark.range(400).select(
        (F.pmod(F.xxhash64("id"), F.lit(9)) / 2 + 0.5).alias("rating"),
        *[(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(9)) / 2 + 0.5).alias(c) for i, c in enumerate(evaluation.FEATURES)])
    best = min(evaluation.blend_search(rows).collect(), key=lambda r: (r.rmse, r.beta)).beta
    test = rows.withColumn("rating", F.col("movie_mean_rating"))
    found = {r.method: r.rmse for r in evaluation.leaderboard(rows, test).collect()}
    wanted = evaluation.score_table(test, "rating", {"b": evaluation.blend_prediction(best)}).first().rmse
    assert found["movie_user_blend"] == pytest.approx(wanted)


def test_an_applied_release_stays_applied(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(1), "a")
    table.commit(spark.range(2), "b")
    assert table.applied("a") and table.applied("b") and not table.applied("c")
