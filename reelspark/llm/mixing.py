"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each filled with one block of a source.  The
blocks of a source have equally many words, fewer for a small source, so that it
has enough of them to meet its target.  Slot ``i`` belongs to the source that the
i-th golden-ratio point hits on the line of slots that the sources need, so every
stretch of the schedule keeps the weights.  Each source's documents are shuffled and cut into blocks, which its
slots take in order, starting again after the last.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.llm.ordering import running_total
from reelspark.sources.snapshot import materialize

GOLDEN = (5 ** 0.5 - 1) / 2
#: Blocks that every source has at least, if it has as many words.
FEWEST_BLOCKS = 500


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all words by weight; what exceeds ``most`` times a source's size goes to
    the others by weight, until no source is above."""
    goal, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            goal[i] = float(most * sizes[i] if full else weights[i] * unit)
            left -= goal[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return goal


def schedule(docs: DataFrame, goal: list[float], sizes: list[int], lengths: list[int], most: int) -> DataFrame:
    """``number, block, times``: how often the schedule takes each block of each source, whose
    blocks have ``lengths`` words."""
    spark, edges = docs.sparkSession, np.cumsum([words / length for words, length in zip(goal, lengths, strict=True)])
    slots = round(edges[-1]) if len(edges) else 0

    @F.pandas_udf("int")
    def source_at(slot: pd.Series) -> pd.Series:
        point = (slot.to_numpy() + 0.5) * GOLDEN % 1.0
        return pd.Series(np.searchsorted(edges, point * edges[-1], side="right")).astype("int32")

    blocks = spark.createDataFrame([(i, -(-size // length)) for i, (size, length) in enumerate(zip(sizes, lengths, strict=True))], "number int, blocks long")
    rank = F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1
    return (spark.range(slots).select(F.col("id").alias("slot"), source_at("id").alias("number"))
            .withColumn("rank", rank).join(F.broadcast(blocks), "number")
            .where(F.col("rank") < most * F.col("blocks"))
            .groupBy("number", (F.col("rank") % F.col("blocks")).alias("block")).agg(F.count("*").alias("times")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
                slots: int = 1 << 16) -> DataFrame:
    """Say how many words of each document (``doc_id``, ``text``, ``source``) the mix takes.

    Sources in code point order, the null source last, weigh ``weights`` in
    turn.  The mix has ``share`` times the words of the corpus and repeats no
    document more than ``most`` times.  ``slots`` sets the largest block size: the
    words of the corpus over it.  A source comes within a few of its own blocks of
    its target, however small it is beside the others.

    Returns ``doc_id, size, source_size, target, taken``, the same on every run.
    Texts without words have size 0 and are never taken; an empty table gives no
    rows; repeated rows count each; other columns are left out.

    The driver holds one row per source; the schedule has about ``slots`` rows and
    some hundred for each source, whatever the size of the corpus.
    """
    spark = docs.sparkSession
    # The order repeats for rows alike in id and text, which are interchangeable.
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id", "text").alias("order")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size")).collect()
    totals.sort(key=lambda row: (row[0] is None, (row[0] or "").encode()))
    sizes = [row[1] for row in totals]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    longest = -(-sum(sizes) // slots)
    lengths = [max(1, min(longest, size // FEWEST_BLOCKS)) for size in sizes]
    sources = spark.createDataFrame(
        [(row[0], i, row[1], goal[i], lengths[i]) for i, row in enumerate(totals)],
        "name string, number int, source_size long, target double, length long")
    numbered = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    streams = running_total(numbered.where("size > 0"), "number", "order", ["doc_id", "size"], "size", "start")
    first, last = (F.floor(word / F.col("length")) for word in (F.col("start"), F.col("start") + F.col("size") - 1))
    inside = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("length"))
              - F.greatest("start", F.col("block") * F.col("length")))
    taken = (streams.withColumn("block", F.explode(F.sequence(first, last)))
             .join(schedule(docs, goal, sizes, lengths, most), ["number", "block"], "left")
             .groupBy("doc_id", "size", "source_size", "target", "number", "start")
             .agg(F.sum(inside * F.coalesce("times", F.lit(0))).cast("long").alias("taken"))
             .drop("number", "start"))
    return taken.unionByName(numbered.where("size = 0").select(
        "doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken; one that is
    taken in part counts if at least half of it is."""
    times = (mix_sources(docs).where("taken > 0")
             .groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size"))
             .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_times")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       word_count(F.col("text")).alias("size"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("size") == F.col("_size"))
    return (rows.join(times.where("_times > 0"), same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("row.*"))
