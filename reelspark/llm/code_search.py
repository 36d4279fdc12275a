"""Exact nearest neighbours among binary codes by multi-index hashing.

A vector's code holds the sign of each of its components.  Codes are cut into
16-bit segments with one sorted index each.  If a code differs from the query in
no segment by at most r bits, it differs by more than r bits in all of them, so
searching all segments to radius r covers every code within
``segments * (r + 1) - 1`` bits.  Radii grow until the k-th distance found is
covered.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 16


@functools.lru_cache(maxsize=SEGMENT_BITS + 1)
def flips(radius: int) -> np.ndarray:
    """All 16-bit masks with ``radius`` bits set."""
    return np.array([sum(1 << i for i in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


def sign_codes(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """One row of 16-bit segments per vector; missing components count as not positive."""
    bits = np.zeros((len(vectors), -(-width // SEGMENT_BITS) * SEGMENT_BITS), np.uint8)
    for row, vector in zip(bits, vectors, strict=True):
        row[:len(vector)] = np.asarray(vector, float) > 0
    return np.packbits(bits, axis=1).view(np.uint16)


class SegmentIndex:
    """Codes of one block, sorted by each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[order, i], np.arange((1 << SEGMENT_BITS) + 1))
                       for i, order in enumerate(self.orders.T)]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows with a segment that differs from the query's in exactly ``radius`` bits."""
        found = []
        for i, starts in enumerate(self.starts):
            values = flips(radius) ^ int(query[i])
            low, count = starts[values], starts[values + 1] - starts[values]
            filled = count > 0
            low, count = low[filled], count[filled]
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append(self.orders[at, i])
        return np.concatenate(found)

    def nearest(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k nearest ``(distance, id)`` other than ``own``, ties by id."""
        seen, distances = np.zeros(len(ids), bool), np.full(len(ids), -1)
        seen[ids == own] = True
        wanted = min(k, int((~seen).sum()))
        best: list[tuple[int, int]] = []
        for radius in range(SEGMENT_BITS + 1):
            fresh = np.unique(self.within(query, radius))
            fresh = fresh[~seen[fresh]]
            seen[fresh] = True
            distances[fresh] = np.bitwise_count(self.codes[fresh] ^ query).sum(axis=1)
            rows = np.flatnonzero(distances >= 0)
            rows = rows[np.lexsort((ids[rows], distances[rows]))][:k]
            best = list(zip(distances[rows].tolist(), ids[rows].tolist(), strict=True))
            if len(best) >= wanted and (not best or best[-1][0] < len(query) * (radius + 1)):
                break
        return best


def nearest_codes(vectors: DataFrame, k: int = 10, every: int = 100, block_rows: int = 16_384,
                  query_rows: int = 4_096) -> DataFrame:
    """The ``k`` nearest codes, in Hamming distance, of each vector whose id ``every`` divides.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id, rank, vec_id,
    distance``; ties go to the smaller id.  The result is exact: every query meets every
    block of the index, and the best of all blocks are merged.

    Rows without id or vector are left out; null components count as not positive, missing
    ones too; rows that repeat an id count each, but not as neighbours of their own id,
    and ask once, with the least of their vectors; other columns are left out.
    """
    schema = "query_id long, vec_id long, distance int"
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.coalesce(x, F.lit(0)).cast("float")).alias("embedding"))
    rows, width = known.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks, groups = 1 + rows // block_rows, 1 + rows // every // query_rows
    asked = known.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    mark = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).alias("part")
    index = known.select("*", mark, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1))).alias("part"))
    queries = asked.select("*", part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"))

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(index):
            ids, found = index["vec_id"].to_numpy(), SegmentIndex(sign_codes(list(index["embedding"]), width))
            codes = sign_codes(list(queries["embedding"]), width)
            for own, code in zip(queries["vec_id"].tolist(), codes, strict=True):
                out += [(own, i, d) for d, i in found.nearest(code, ids, own, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "distance"])

    found = (queries.groupBy("block", "part").cogroup(index.groupBy("block", "part"))
             .applyInPandas(search, schema))
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))
