"""The trie of all prefixes of conversations: which are shared, and what sharing them saves.

A prefix is known by a digest that chains those of its turns.  Totals over subtrees are
taken in shards of conversations, so a prefix that most conversations share is spread over
all of them: each prefix counts in the shard of the first conversation that has it, whose
other prefixes are the ones above.  A shard keeps its prefixes in flat arrays, addressed by a
minimal perfect hash, and adds them up from the deepest to the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.hashing import mix
from reelspark.operators.joins import join_by_key
from reelspark.sources.snapshot import materialize

#: Digest of the empty prefix.
ROOT = bytes(16)

#: Prefixes, repeated ones included, of the conversations in one shard.
SHARD_ROWS = 20_000


def chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The prefix that each turn ends; rows come in order of conversation and turn."""
    conversation, depth, digest = None, 0, ROOT
    for batch in batches:
        depths, nodes, parents = [], [], []
        for conv_id, turn in zip(batch["conv_id"].tolist(), batch["digest"], strict=True):
            if conv_id != conversation:
                conversation, depth, digest = conv_id, 0, ROOT
            parents.append(digest)
            depth, digest = depth + 1, xxhash.xxh3_128_digest(digest + bytes(turn))
            depths.append(depth)
            nodes.append(digest)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "depth": depths, "node": nodes, "parent": parents,
                            "tokens": batch["tokens"]})


def prefixes(turns: DataFrame) -> DataFrame:
    """Write and return ``conv_id, depth, node, parent, tokens``: one row for each turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    return materialize(
        turns.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), "turn",
            F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("digest"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
        .mapInPandas(chained, "conv_id long, depth long, node binary, parent binary, tokens long"), "prefixes")


def as_digests(column: pd.Series) -> np.ndarray:
    """One row of two 64-bit numbers for each digest."""
    return np.frombuffer(b"".join(map(bytes, column)), np.uint64).reshape(-1, 2)


class DigestTable:
    """Gives each of n distinct digests a slot of its own from 0 to n - 1.

    Digests that are alone in their cell take it; the others go on to a smaller table.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, given = digests, 0
        while len(rest):
            cell = self.cells(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(cell, minlength=2 * len(rest)) == 1
            self.levels.append((alone, given + np.cumsum(alone) - 1))
            given += int(alone.sum())
            rest = rest[~alone[cell]]
        self.digests = np.zeros_like(digests)
        self.digests[self.slots(digests)] = digests
        if not np.array_equal(self.digests[self.slots(digests)], digests):
            raise ValueError("two digests share a slot")

    @staticmethod
    def cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] ^ mix(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slots of digests that the table was made of."""
        out, left = np.zeros(len(digests), np.int64), np.arange(len(digests))
        for level, (alone, slot) in enumerate(self.levels):
            cell = self.cells(digests[left], level, len(alone))
            out[left[alone[cell]]] = slot[cell[alone[cell]]]
            left = left[~alone[cell]]
        return out


def subtree_totals(rows: pd.DataFrame) -> pd.DataFrame:
    """``node, n_leaves, saved_tokens``: what the prefixes of a shard and all below them hold."""
    nodes = as_digests(rows["node"])
    table = DigestTable(np.unique(nodes, axis=0))
    n, slot = len(table.digests), table.slots(nodes)
    parent, depth = np.zeros(n, np.int64), np.zeros(n, np.int64)
    depth[slot] = rows["depth"]
    below = rows["depth"].to_numpy() > 1
    parent[slot[below]] = table.slots(as_digests(rows["parent"][below]))
    totals = np.zeros((n, 2), np.int64)
    np.add.at(totals, slot, rows[["n_leaves", "saved_tokens"]].to_numpy())
    order = np.argsort(depth, kind="stable")
    starts = np.searchsorted(depth[order], np.arange(2, depth.max() + 2))
    for start, end in zip(starts[-2::-1], starts[:0:-1], strict=True):
        np.add.at(totals, parent[order[start:end]], totals[order[start:end]])
    return pd.DataFrame({"node": [d.tobytes() for d in table.digests], "n_leaves": totals[:, 0],
                         "saved_tokens": totals[:, 1]})


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All distinct prefixes of conversations, and the one at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` has the ``conv_id`` of all
    conversations, those without turns included.  Returns two tables:

    * ``node, parent`` (digests), ``depth, conv_id`` (the smallest that has the prefix),
      ``parent_conv_id, n_convs, n_children, n_leaves`` (prefixes in the subtree that nothing
      continues) and ``saved_tokens`` (words that need not be processed again if each prefix in
      the subtree is processed once), from the empty prefix at depth 0 on;
    * ``conv_id, node`` for each conversation.

    Turns are ordered by ``turn``, null first; those of one number in a fixed order.  Null roles
    and texts count as empty, rows without ``conv_id`` are left out, repeated turns count each
    and repeated ids once.  No conversations give no prefixes.  A conversation is read as a
    stream, but a shard holds some 60 bytes for each of its turns.
    """
    found = prefixes(turns)
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    last = found.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = materialize(ids.join(last, "conv_id", "full").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")),
                       "conversation-ends")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                    F.lit(0).cast("long").alias("tokens"), "conv_id", "n_convs"))
    distinct = materialize(found.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("tokens").alias("tokens"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).unionByName(root), "distinct-prefixes")
    children = distinct.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(distinct.join(children, "node", "left").fillna(0, ["n_children"]), "prefix-nodes")

    own = nodes.where("depth > 0").select(
        "conv_id", "depth", "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens"))
    none = F.lit(0).cast("long")
    shards = 1 + found.count() // SHARD_ROWS
    totals = (found.select("conv_id", "depth", "node", "parent", none.alias("n_leaves"), none.alias("saved_tokens"))
              .unionByName(own).groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)))
              .applyInPandas(subtree_totals, "node binary, n_leaves long, saved_tokens long")
              .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    everything = own.agg(F.lit(ROOT).alias("node"), F.greatest(F.coalesce(F.sum("n_leaves"), none), F.lit(1)).alias("n_leaves"),
                         F.coalesce(F.sum("saved_tokens"), none).alias("saved_tokens"))
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                 F.col("n_children").alias("siblings"))
    full = nodes.join(totals.unionByName(everything), "node")
    return join_by_key(full, above, ["parent"], weight="siblings").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends
