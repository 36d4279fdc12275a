"""Merges change nothing when rerun; parsers handle the awkward line shapes."""

import pytest

from reelspark.operators.profiles import clean_and_rejected, quality_report
from reelspark.plans import ingest, inputs
from reelspark.session import table_path
from reelspark.sources.lines import parse_movie_lines, parse_rating_lines
from reelspark.sources.store import DropTable
from reelspark.sources.tables import table_location
from tests.support import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


@pytest.fixture
def warehouse(spark, tmp_path):
    previous = spark.conf.get("reelspark.warehouse", None)
    spark.conf.set("reelspark.warehouse", str(tmp_path / "warehouse"))
    yield
    spark.conf.set("reelspark.warehouse", previous) if previous else spark.conf.unset("reelspark.warehouse")


@pytest.mark.parametrize("job, store_name, source", [
    (ingest.catalogue_upsert, "catalogue_releases", "movies"),
    (ingest.ratings_upsert_latest, "rating_drops", "ratings"),
])
def test_rerun_changes_nothing(spark, warehouse, job, store_name, source):
    folder = data_dir("sf0.001")
    first = _rows(job(spark, folder))
    store = DropTable(spark, table_path(spark, store_name, table_location(folder, source)))
    drops = store.drops()
    assert len(drops) == 1
    assert first == _rows(job(spark, folder))
    assert store.drops() == drops


def test_later_drops_win_and_base_tables_may_change(spark, warehouse, tmp_path):
    def write(name, rows, schema, where=tmp_path):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{where}/{name}.parquet")

    def drop(folder, title, stars):
        # Made-up drops: one catalogue line and one rating line each.
        for name, line in [("movie_lines", f"1::{title}::Drama"), ("rating_lines", f"5::1::{stars}::900")]:
            write(name, [(1, "f", line)], "line_id long, source_file string, line string", folder)

    movies, ratings = "movie_id long, title string, genres string", "user_id long, movie_id long, rating double, rated_at long"
    write("movies", [(1, "Old", "Drama"), (2, "Two", None)], movies)
    write("ratings", [(5, 1, 2.0, 900), (6, 2, None, None)], ratings)
    results = []
    kept = {}
    for title, stars in [("First", 3), ("Second", 1), ("First", 3)]:
        if title not in kept:
            kept[title] = tmp_path / title
            drop(kept[title], title, stars)
        for name in ["movie_lines.parquet", "rating_lines.parquet"]:
            link = tmp_path / name
            link.unlink(missing_ok=True)
            link.symlink_to(kept[title] / name)
        results.append((_rows(ingest.catalogue_upsert(spark, str(tmp_path))),
                        _rows(ingest.ratings_upsert_latest(spark, str(tmp_path)))))
    assert results[0] == ([(1, "First", "Drama", "release"), (2, "Two", None, "kept")],
                          [(5, 1, 3.0, 900), (6, 2, None, None)])
    assert results[1][0][0][1] == "Second" and results[1][1][0][2] == 1.0
    report = {r.movie_id: r for r in ingest.drop_refresh_run(spark, str(tmp_path)).collect()}
    assert list(report) == [1]
    assert tuple(report[1]) == (1, "Second", "changed", 1, 1, 2.0, 1.0)
    assert results[2] == results[1]
    write("movies", [(1, "Old", "Drama"), (3, "Three", "War")], movies)
    assert _rows(ingest.catalogue_upsert(spark, str(tmp_path))) == [
        (1, "Second", "Drama", "release"), (3, "Three", "War", "kept")]


def test_clean_ratings_pass_every_check_and_stay_as_they_are(spark):
    ratings, movies = inputs.ratings(spark, data_dir("odd")), inputs.movies(spark, data_dir("odd"))
    clean, rejected = clean_and_rejected(ratings, movies)
    assert {r.n_rows for r in quality_report(clean, movies).collect()} == {0}
    assert clean.count() + rejected.count() == ratings.count()
    assert rejected.where("size(reasons) = 0").count() == 0
    again, none = clean_and_rejected(clean, movies)
    assert none.count() == 0 and again.exceptAll(clean).count() == 0 and again.count() == clean.count()


def test_rating_line_shapes(spark):
    # Made-up drop lines covering each accepted and rejected shape.
    lines = ["1::2::4::100", "1::2::4.0::100\r", " 3 :: 4 :: 4.5 :: 200 ", "5\t6\t3\t300",
             "userId::movieId::rating::timestamp", "", "7::8::4,5::400", "7::8::five::400",
             "7::8::5.5::400", "7::8::4::400::400", "7::8::4", "99999999999999999999::1::4::1",
             "-3::8::2.5::400", "7::8::3.7::400"]
    df = spark.createDataFrame([(i, "f", s) for i, s in enumerate(lines)],
                               "line_id long, source_file string, line string")
    got = {r.line_id: r for r in parse_rating_lines(df).collect()}
    accepted = {i for i, r in got.items() if r.accepted}
    assert accepted == {0, 1, 2, 3, 12}
    assert (got[2].user_id, got[2].movie_id, got[2].rating, got[2].rated_at) == (3, 4, 4.5, 200)
    assert got[6].user_id is None and got[6].rating is None


def test_movie_line_shapes(spark):
    # Made-up catalogue lines: extra separators stay in genres, missing fields are ''.
    lines = ["1::a::b::c", "1::a", "﻿movieId::title::genres", " 12 ::T (1999)::Drama\r",
             "12\tT\tDrama", "x1::T::G", "5::Title::"]
    df = spark.createDataFrame([(i, "f", s) for i, s in enumerate(lines)],
                               "line_id long, source_file string, line string")
    got = {r.line_id: r for r in parse_movie_lines(df).collect()}
    assert got[0].genres == "b::c" and got[0].title == "a"
    assert got[1].genres == "" and got[1].accepted
    assert not got[2].accepted and not got[4].accepted and not got[5].accepted
    assert got[3].movie_id == 12 and got[3].genres == "Drama"
    assert got[6].genres == ""


def test_clean_and_rejected_rows_come_from_one_sort(spark):
    for table in clean_and_rejected(inputs.ratings(spark, data_dir("odd")), inputs.movies(spark, data_dir("odd"))):
        assert "Window" not in table._jdf.queryExecution().optimizedPlan().toString()
