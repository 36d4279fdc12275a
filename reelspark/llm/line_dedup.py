"""Removal of repeated passages, found through runs of whole lines.

Every line starts and ends a shortest run of lines that is long enough to count
as a passage.  A longer passage is made up of such runs whatever stands around
it, so cutting all runs that stand elsewhere too removes it up to its edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.batches import small_parts
from reelspark.sources.snapshot import materialize

#: The least characters of a passage, with the line ends inside it.
LEAST_CHARS = 40


def line_runs(lines: list[str]) -> Iterator[tuple[int, int]]:
    """``(first line, lines)`` of the shortest passage from each line on and of the shortest up to each line.

    Several lines that are too short for a passage count as a whole.
    """
    start, chars = 0, -1
    for end, line in enumerate(lines):
        chars += len(line) + 1
        if chars < LEAST_CHARS and start:
            yield start - 1, end + 2 - start
        while chars >= LEAST_CHARS:
            yield start, end + 1 - start
            chars -= len(lines[start]) + 1
            start += 1
    if not start and len(lines) > 1:
        yield 0, len(lines)


def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of lines, with its hash and whether its text has no other line."""
    for batch in small_parts(batches):
        rows, starts, counts, runs, alone = [], [], [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            lines = text.split("\n")
            for start, n in line_runs(lines):
                rows.append(row)
                starts.append(start)
                counts.append(n)
                runs.append(xxhash.xxh64_intdigest("\n".join(lines[start:start + n])) - (1 << 63))
                alone.append(len(lines) == 1)
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_pydict({
            "key": batch["key"].take(at), "of_text": batch["of_text"].take(at), "start": pa.array(starts, pa.int32()),
            "n": pa.array(counts, pa.int32()), "run": pa.array(runs, pa.int64()), "alone": pa.array(alone, pa.bool_())})


def wordings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of the given runs of each text."""
    for batch in small_parts(batches):
        out = {}
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
            lines = text.split("\n")
            for run in runs:
                out[run["run"], "\n".join(lines[run["start"]:run["start"] + run["n"]])] = None
        yield pa.RecordBatch.from_pydict({"run": pa.array([run for run, _ in out], pa.int64()),
                                          "body": pa.array([body for _, body in out], pa.string())})


def without_lines(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
    """The text without the lines in any of the runs ``(start, n)``, and how many these were; null stays null."""
    out = []
    for body, runs in zip(text, gone, strict=True):
        if body is None:
            out.append((None, 0))
            continue
        cut = {i for run in runs for i in range(run["start"], run["start"] + run["n"])}
        out.append(("\n".join(line for i, line in enumerate(body.split("\n")) if i not in cut), len(cut)))
    return pd.DataFrame(out, columns=["text", "lines"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut passages of one or more whole lines that stand elsewhere too; their first place keeps them.

    A passage has at least LEAST_CHARS characters or is a whole text.  The first
    place is the one with the smallest ``doc_id`` (null first), then the earliest line.  Returns
    the rows and columns of ``docs`` with the shortened ``text``, plus
    ``lines_removed``; a column of that name in ``docs`` is replaced.  A text
    that is repeated as a whole becomes empty, but one of a single line is never
    cut: it only keeps its line from standing in later texts.  Null and empty
    texts stay as they are.  Rows alike in id and text count as one document and
    get the same result.

    Runs are compared by hash and then by their bytes: a hash that stands for
    two different passages removes nothing.
    """
    of_text = F.xxhash64("text")
    texts = with_null_ids(docs.where("text <> ''").select(F.col("doc_id").cast("long").alias("key"),
                                                          of_text.alias("of_text"), "text"))
    found = materialize(texts.mapInArrow(
        passages, "key long, of_text long, start int, n int, run long, alone boolean"), "line-runs")
    place = F.struct("key", "of_text", "start")
    repeated = (found.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where(F.col("first") != F.col("last")).select("run", "first"))
    places = materialize(found.join(repeated, "run"), "repeated-line-runs")

    runs = places.groupBy("key", "of_text").agg(F.collect_set(F.struct("start", "n", "run")).alias("runs"))
    # Hashes that stand for two passages are a handful in any corpus.
    unsure = F.broadcast(texts.join(runs, ["key", "of_text"]).select("text", "runs")
                         .mapInArrow(wordings, "run long, body string")
                         .groupBy("run").agg(F.min("body").alias("low"), F.max("body").alias("high"))
                         .where("low <> high").select("run"))
    # A run that overlaps its own first place, as in a column of equal values, belongs to it.
    in_first = ((F.col("key") == F.col("first.key")) & (F.col("of_text") == F.col("first.of_text"))
                & (F.col("start") < F.col("first.start") + F.col("n")))
    gone = (places.where(~in_first & ~F.col("alone")).join(unsure, "run", "left_anti")
            .groupBy("key", "of_text").agg(F.collect_set(F.struct("start", "n")).alias("gone")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), of_text.alias("of_text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"))
    cut = F.pandas_udf(without_lines, "text string, lines int")
    # Only texts with something to cut are sent to Python.
    left = keyed.join(gone, ["key", "of_text"], "left").select(
        "row", cut(F.when(F.col("gone").isNotNull(), F.col("row.text")), "gone").alias("left"))
    return left.select(*[F.coalesce("left.text", "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`")
                         for c in docs.columns if c != "lines_removed"], F.col("left.lines").alias("lines_removed"))


#: Stands for a missing id, and sorts before every other.
NO_ID = -(1 << 63)


def with_null_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", F.coalesce("key", F.lit(NO_ID)))
