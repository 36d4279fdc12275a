"""Hard negatives by an inverted multi-index.

Each half of the vectors has a codebook; a pair of codewords is a cell.  No vector of a cell
scores higher than the sum of two bounds: the score of each codeword, plus its radius times the
length of that half of the query.  A heap visits the cells in order of these sums, so
a search ends as soon as no further cell can change its result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.sources.snapshot import materialize

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
CODEWORDS = 16
#: The codebooks are fitted on about this many vectors.
SAMPLE = 10_000
#: Most vectors of the index, and most queries, that a task searches at once.
BLOCK_ROWS, QUERY_ROWS = 65_536, 16_384
#: Vectors that are scored together.
SCORED_ROWS = 1_024


def codebook(half: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Centres of k-means, started from vectors spread over the sample."""
    centres = half[np.linspace(0, len(half) - 1, min(CODEWORDS, len(half))).astype(int)].astype(float)
    for _ in range(rounds):
        code = nearest(half, centres)
        for i in np.unique(code):
            centres[i] = half[code == i].mean(axis=0)
    return centres


def nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The codeword nearest to each row."""
    return ((centres ** 2).sum(axis=1) - 2 * half @ centres.T).argmin(axis=1)


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


class MultiIndex:
    """The vectors of one block, sorted by cell."""

    def __init__(self, rows: pd.DataFrame, books: list[np.ndarray]):
        self.books, self.cut = books, books[0].shape[1]
        vectors = as_matrix(rows["vector"], self.cut + books[1].shape[1])
        codes = [nearest(half, book) for half, book in zip(self.halves(vectors), books, strict=True)]
        self.radii = []
        for half, book, code in zip(self.halves(vectors), books, codes, strict=True):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.vectors = vectors[order]
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.longest = float(np.linalg.norm(vectors, axis=1).max())

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., :self.cut], vectors[..., self.cut:]

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """``(most that a vector can score, cell)`` from the highest bound down."""
        bounds = []
        for half, book, radius in zip(self.halves(query), self.books, self.radii, strict=True):
            length = np.linalg.norm(half)
            # Codewords without vectors come last; the product of an infinite radius and 0 is undefined.
            bounds.append(np.where(np.isinf(radius), -np.inf, book @ half + np.where(np.isinf(radius), 0, radius) * length))
        first, second = (np.argsort(-b, kind="stable") for b in bounds)
        a, b = bounds[0][first], bounds[1][second]
        rounding = 1e-9 * (1 + np.linalg.norm(query) * self.longest)
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap and heap[0][0] < np.inf:
            bound, i, j = heapq.heappop(heap)
            yield rounding - bound, first[i] * len(b) + second[j]
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))

    def scored(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """``(bound on all that follow, rows, their scores)``, many cells at a time."""
        rows: list[np.ndarray] = []
        held = 0
        for bound, cell in self.cells(query):
            if held >= SCORED_ROWS:
                at = np.concatenate(rows)
                yield bound, at, self.vectors[at] @ query
                rows, held = [], 0
            rows.append(np.arange(self.starts[cell], self.starts[cell + 1]))
            held += len(rows[-1])
        if held:
            at = np.concatenate(rows)
            yield -np.inf, at, self.vectors[at] @ query


class Best:
    """The first ``k`` rows by falling score, ties by id, among those from ``low`` to ``high``."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = self.scores[-1] if len(self.scores) == self.k else self.low
        fits = (scores >= least) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            first = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[first], ids[first]

    def settled(self, bound: float) -> bool:
        """Whether rows that score ``bound`` at most can't change the result."""
        return bound < (self.scores[-1] if len(self.scores) == self.k else self.low)


def blocked_search(index: DataFrame, queries: DataFrame, rows: int, asked: int, schema: str,
                   search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Search every block of the index for every block of queries, each pair in a group of its own."""
    blocks = max(1 + rows // BLOCK_ROWS, index.sparkSession.sparkContext.defaultParallelism)
    parts = 1 + asked // QUERY_ROWS
    block, part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts))

    def each(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    index = index.select("*", block.alias("block"), each(parts).alias("part"))
    queries = queries.select("*", part.alias("part"), each(blocks).alias("block"))
    return queries.groupBy("block", "part").cogroup(index.groupBy("block", "part")).applyInPandas(
        lambda some, of: search(some, of) if len(some) and len(of) else pd.DataFrame(), schema)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """Rows of other labels that score nearly as high as the nearest rows of an anchor's own label.

    ``vectors`` has ``vec_id, embedding, label``.  Anchors are the rows whose id ``every``
    divides.  A score is the inner product with the anchor, in whole numbers (see SCALE).  The
    positives of an anchor are its highest-scoring other rows of the same label; the negatives of
    a positive are the highest-scoring rows of other labels from ``percent`` percent of its
    score up to its score.  Ties go to the smaller id.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.  Results are exact.

    Rows with a null id, label, vector or component take no part, nor do those with a component
    that isn't finite.  Of rows with the same id the smallest counts.  Vectors that are shorter
    than others end in zeros.  Scores must stay below 2**53.  Other columns are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = materialize(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "vectors")
    rows, width = known.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 2)
    share = SAMPLE / max(rows, 1)
    sample = as_matrix(known.where(F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(1 << 30)) < share * (1 << 30))
                       .select("vector").toPandas()["vector"], width)
    if not len(sample):
        sample = np.zeros((1, width))
    books = [codebook(half) for half in (sample[:, :width // 2], sample[:, width // 2:])]

    def like_anchor(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        index, out = MultiIndex(block, books), []
        for own, label, query in zip(queries["vec_id"], queries["label"], as_matrix(queries["vector"], width), strict=True):
            best = Best(positives)
            for bound, at, scores in index.scored(query):
                fits = (index.labels[at] == label) & (index.ids[at] != own)
                best.add(scores[fits], index.ids[at[fits]])
                if best.settled(bound):
                    break
            out += [(own, i, s) for i, s in zip(best.ids, best.scores, strict=True)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    def nearly_as_high(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        index, out = MultiIndex(block, books), []
        for own, label, query, chosen in zip(queries["vec_id"], queries["label"], as_matrix(queries["vector"], width),
                                             queries["positives"], strict=True):
            found = [(p["positive_id"], Best(negatives, percent * p["positive_score"] / 100, p["positive_score"]))
                     for p in chosen]
            for bound, at, scores in index.scored(query):
                other = index.labels[at] != label
                for _, best in found:
                    best.add(scores[other], index.ids[at[other]])
                if all(best.settled(bound) for _, best in found):
                    break
            out += [(own, positive, i, best.high, s) for positive, best in found
                    for i, s in zip(best.ids, best.scores, strict=True)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    anchors = known.where(F.col("vec_id") % every == 0)
    asked = anchors.count()
    near = blocked_search(known, anchors, rows, asked, "anchor_id long, positive_id long, positive_score long", like_anchor)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    hard = blocked_search(
        known, materialize(anchors.join(chosen, "vec_id"), "anchors"), rows, asked,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long", nearly_as_high)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
