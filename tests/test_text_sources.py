"""Raw text files read into typed tables, round-tripped through Parquet."""

import os

from pyspark.sql import functions as F

from reelspark.sources.lines import parse_rating_lines
from reelspark.sources.text import read_catalogue_text, read_lines, read_rating_text, write_table
from tests.support import data_dir


def _write_text(lines, path):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_rating_files_parse_like_the_line_table(spark, tmp_path):
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "rating_lines.parquet"))
    lines = [r.line for r in table.orderBy("line_id").collect()]
    folder = tmp_path / "drops"
    folder.mkdir()
    half = len(lines) // 2
    _write_text(lines[:half], folder / "a.dat")
    _write_text(lines[half:], folder / "b.dat")
    from_files = read_rating_text(spark, str(folder))
    expected = parse_rating_lines(table).where("accepted").select(
        "user_id", "movie_id", "rating", "rated_at")
    assert from_files.exceptAll(expected).count() == 0
    assert expected.exceptAll(from_files).count() == 0
    out = str(tmp_path / "ratings.parquet")
    write_table(from_files, out)
    assert spark.read.parquet(out).exceptAll(from_files).count() == 0


def test_catalogue_file_later_line_wins(spark, tmp_path):
    # Made-up catalogue lines: a header, a repeated id, extra separators, a bad id.
    lines = ["movieId::title::genres", "1::Old (1990)::Drama", "2::A::B::C", "x::Bad::Drama",
             "1::New (1991)::Comedy"]
    path = tmp_path / "movies.dat"
    _write_text(lines, path)
    got = {r.movie_id: (r.title, r.genres) for r in read_catalogue_text(spark, str(path)).collect()}
    assert got == {1: ("New (1991)", "Comedy"), 2: ("A", "B::C")}
    assert read_catalogue_text(spark, str(path)).where(F.col("movie_id").isNull()).count() == 0


def test_lines_keep_their_order_however_files_are_split(spark, tmp_path):
    # Made-up releases: every id again and again, and a stretch of empty lines.
    files = {name: [f"{i % 40}::{name} {i} ({1900 + i % 100})::Drama" for i in range(n)] + [""] * 300 + [f"7::{name} last::Drama"]
             for name, n in (("b", 400), ("a", 900), ("c", 30))}
    for name, lines in files.items():
        _write_text(lines, tmp_path / f"{name}.dat")
    keep = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("1000", "70"):
            for key in keep:
                spark.conf.set(key, size if "max" in key else "1")
            rows = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
            assert [r.line for r in rows] == [line for name in sorted(files) for line in files[name]]
            assert len({r.line_id for r in rows}) == len(rows)
            got = {r.movie_id: r.title for r in read_catalogue_text(spark, str(tmp_path)).collect()}
            assert got[7] == "c last" and got[3] == "c 3 (1903)" and got[39] == "b 399 (1999)"
    finally:
        for key, value in keep.items():
            spark.conf.set(key, value)
