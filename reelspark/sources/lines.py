"""Parsers for raw ``::``-separated text drops, one line per row.

Rating lines are ``userId::movieId::rating::timestamp`` (tab-separated when a
line has no ``::``); catalogue lines are ``movieId::title::genres`` where the
third field keeps any further separators.  Parsing is pure column
expressions, so it runs inside whole-stage codegen on every partition of
the drop; rejected lines keep their raw text for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.columns import is_half_star

# \z is the very end; $ would also match before a last line break.
SIGNED_WHOLE = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
BLANKS = " \t"


def without_carriage_return(line: str | Column = "line") -> Column:
    """The line with one trailing carriage return removed."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(BLANKS))


def whole_number(text: Column, pattern: str = SIGNED_WHOLE) -> Column:
    """Parse as BIGINT when the text is a whole number that fits, else null."""
    return F.when(text.rlike(pattern), text.try_cast("long"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """One row per line: parsed ``user_id, movie_id, rating, rated_at`` and ``accepted``.

    A line is accepted when it has exactly four fields that parse (after
    trimming blanks) as whole user id, movie id and time fitting BIGINT and a
    plain decimal rating in 0.5..5 by halves; other lines get null fields.
    """
    text = without_carriage_return("line")
    sep = F.when(text.contains("::"), F.lit("::")).otherwise(F.lit("\t"))
    parts = F.split(text, sep, -1)
    fields = [trimmed(F.get(parts, i)) for i in range(4)]
    user, movie = whole_number(fields[0]), whole_number(fields[1])
    rating = F.when(fields[2].rlike(PLAIN_DECIMAL), fields[2].try_cast("double"))
    stamp = whole_number(fields[3])
    ok = ((F.size(parts) == 4) & user.isNotNull() & movie.isNotNull() & stamp.isNotNull()
          & F.coalesce(is_half_star(rating), F.lit(False)))
    parsed = lines.select("line_id", "source_file", "line", ok.alias("accepted"),
                          user.alias("_u"), movie.alias("_m"), rating.alias("_r"),
                          stamp.alias("_t"), (text == F.lit("")).alias("empty"))
    keep = F.col("accepted")
    return parsed.select(
        "line_id", "source_file",
        F.when(keep, F.col("_u")).alias("user_id"), F.when(keep, F.col("_m")).alias("movie_id"),
        F.when(keep, F.col("_r")).alias("rating"), F.when(keep, F.col("_t")).alias("rated_at"),
        "accepted", "empty", "line")


def rating_file_summary(parsed: DataFrame) -> DataFrame:
    """Per source file: lines read, accepted, rejected, empty and repeated."""
    return parsed.groupBy("source_file").agg(
        F.count("*").alias("n_lines"), F.count_if("accepted").alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.count_if("empty").alias("n_empty"),
        (F.count("*") - F.count_distinct("line")).alias("n_repeated"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """One row per line: id, title and genres split at the first two ``::``, and ``accepted``.

    Missing fields are ''; the id must be digits after trimming blanks and fit BIGINT.
    """
    parts = F.split(without_carriage_return("line"), "::", 3)
    movie = whole_number(trimmed(F.get(parts, 0)), DIGITS)
    return lines.select(
        "line_id", "source_file", movie.alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
        movie.isNotNull().alias("accepted"), "line")


def latest_release(parsed_movies: DataFrame) -> DataFrame:
    """Accepted catalogue lines reduced to one per movie id: the largest line id wins."""
    accepted = parsed_movies.where("accepted")
    return accepted.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres", "line_id"), "line_id").alias("_w")).select(
        "movie_id", F.col("_w.title").alias("title"), F.col("_w.genres").alias("genres"),
        F.col("_w.line_id").alias("line_id"))
