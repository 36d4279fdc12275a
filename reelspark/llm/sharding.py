"""Consistent-hash sharding with virtual nodes and bounded loads."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.ordering import running_total
from reelspark.sources.snapshot import materialize


def ring(shards: int, points: int) -> tuple[np.ndarray, list[int]]:
    """Sorted positions of ``points`` virtual nodes per shard, and the shard at each."""
    nodes = sorted((xxhash.xxh64_intdigest(f"{shard}/{i}") - (1 << 63), shard)
                   for shard in range(shards) for i in range(points))
    return np.array([position for position, _ in nodes], np.int64), [shard for _, shard in nodes]


def place(counts: dict[int, int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Fill the shards: the keys of each arc go to the arc's shard while it has room, and
    what is left moves on to the next node clockwise until all keys are placed.

    Returns pieces ``(arc, first, last, shard, slot)``: the arc's keys numbered
    ``first .. last`` take the shard's slots from ``slot`` on.
    """
    room, used = list(room), [0] * len(room)
    left = {arc: (0, n) for arc, n in sorted(counts.items())}
    pieces, hop = [], 0
    while left:
        for arc, (done, n) in list(left.items()):
            shard = owners[(arc + hop) % len(owners)]
            take = min(n - done, room[shard])
            if take:
                pieces.append((arc, done, done + take - 1, shard, used[shard]))
                room[shard] -= take
                used[shard] += take
            left[arc] = (done + take, n)
            if done + take == n:
                del left[arc]
        hop += 1
    return pieces


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows each shard may hold: the mean plus ``slack``; without slack they add up to ``rows``."""
    if slack > 0:
        return [int(np.ceil(rows / shards * (1 + slack)))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def shard_documents(docs: DataFrame, shards: int = 8, points: int = 128, slack: float = 0.0) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to a shard.

    The key on the ring is the text, so copies land together until their shard
    is full; keys that find it full continue clockwise.  ``slack`` is how far
    above the mean a shard may grow: 0 makes row counts differ by one at most,
    more slack moves fewer rows when shards are added.

    Returns ``doc_id, size, text_crc32, shard, slot``: size is UTF-8 bytes plus
    one, slots are numbered from 0 in each shard without gaps.  A null text
    counts as empty; null and repeated ids and repeated rows are rows like any
    other; an empty table gives no rows; other columns are left out.

    The driver holds the ring and the row count of each of its arcs, never rows.
    """
    positions, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, position.to_numpy()) % len(positions)).astype("int32")

    text = F.coalesce(F.col("text"), F.lit(""))
    keys = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        arc_of(F.xxhash64(text)).alias("arc"), F.xxhash64(text, "doc_id").alias("order"),
        F.lit(1).alias("one")), "shard-keys")
    counts = {row["arc"]: row["count"] for row in keys.groupBy("arc").count().collect()}
    pieces = place(counts, owners, capacities(sum(counts.values()), shards, slack))
    spark = docs.sparkSession
    table = spark.createDataFrame(pieces, "arc int, first long, last long, shard int, slot_start long")
    numbered = running_total(keys, "arc", "order", ["doc_id"], "one", "number")
    # At most one piece per arc and shard, whatever the number of rows.
    return (numbered.join(F.broadcast(table), "arc")
            .where(F.col("number").between(F.col("first"), F.col("last")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("slot_start") + F.col("number") - F.col("first")).alias("slot")))
