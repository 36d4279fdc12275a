"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A text's set holds its distinct 5-word shingles.  One permutation scatters the
shingles over a circle; the second one, turned by one more step for each
coordinate, gives all minima of the signature.  Sets that agree in one band of
the signature share a bucket.

Buckets can hold thousands of near copies, so their pairs are never listed.
Each set also has a parity sketch: a bit array in which every shingle flips one
bit.  Two sketches differ in at most as many bits as the sets differ in
shingles, so a pair whose sketches differ too much is certainly not linked.
Among the other pairs of a bucket a spanning tree of the closest ones is enough;
its links are confirmed on the full sets.  A last pass looks at all pairs left
between different components, so no link is lost to a tree edge that failed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.components import connected_components
from reelspark.llm.hashing import as_bytes, mix, prefix_hashes, signed, span_hashes
from reelspark.sources.snapshot import materialize

SHINGLE_WORDS = 5
#: 32 bands of 6 coordinates miss a pair of similarity 0.85 once in four million, one of 0.8 once in 17,000.
BANDS, ROWS = 32, 6
SKETCH_BITS = 1024
#: Sets compared with each other in one go; larger buckets are compared block by block.
BLOCK = 4096


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a whole text: runs of five lower-case words, or
    all words if there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = as_bytes(b" ".join(words).decode())
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    n = min(SHINGLE_WORDS, len(words))
    return np.unique(span_hashes(prefix_hashes(data), starts[:len(starts) - n + 1], ends[n - 1:]))


TURNS = np.arange(BANDS * ROWS, dtype=np.uint32)
BAND_FACTORS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(members: np.ndarray) -> np.ndarray:
    """Circulant MinHash: the least value of the second permutation over the set, for each turn."""
    circle, least = (mix(members) >> np.uint64(32)).astype(np.uint32), np.full(len(TURNS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(circle), 512):
        x = circle[start:start + 512, None] - TURNS
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(least, x.min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64) * BAND_FACTORS
    return mix(mix(rows).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def parity_sketch(members: np.ndarray) -> bytes:
    """A bit for each residue of the shingle hashes: whether an odd number of them falls on it."""
    odd = np.bincount((members % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def described(text: pd.Series) -> pd.DataFrame:
    """Size, identity, bucket keys and sketch of each text's set; nulls for an empty set."""
    out = []
    for members in map(shingles, text):
        if len(members):
            out.append((len(members), xxhash.xxh3_128_digest(members.tobytes()),
                        signed(band_keys(signature(members))), parity_sketch(members)))
        else:
            out.append((0, None, None, None))
    return pd.DataFrame(out, columns=["n", "node", "bands", "sketch"])


def linked(first: pd.Series, second: pd.Series, percent: int) -> pd.Series:
    """Whether the full sets of two texts have a similarity of at least ``percent``."""
    out, of_text, members = [], None, np.zeros(0, np.uint64)
    for a, b in zip(first, second, strict=True):
        if of_text != a:
            of_text, members = a, shingles(a)
        other = shingles(b)
        both = len(np.intersect1d(members, other, assume_unique=True))
        out.append(100 * both >= percent * (len(members) + len(other) - both))
    return pd.Series(out, dtype=bool)


class Bucket:
    """Sets of one bucket, compared by their sketches."""

    def __init__(self, rows: pd.DataFrame, percent: int):
        self.percent = percent
        self.nodes, self.n = rows["node"].to_numpy(), rows["n"].to_numpy(np.int64)
        self.part = pd.factorize(rows["part"])[0]
        self.bits = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)

    def distances(self, i: int) -> np.ndarray:
        """Sketch difference over set sizes of row i and every row; infinite where no link is possible."""
        differ = np.bitwise_count(self.bits ^ self.bits[i]).sum(axis=1, dtype=np.int64)
        total = self.n + self.n[i]
        possible = (100 + self.percent) * differ <= (100 - self.percent) * total
        return np.where(possible & (self.part != self.part[i]), differ / total, np.inf)

    def tree(self) -> Iterator[tuple[bytes, bytes]]:
        """Edges of a spanning forest of the closest pairs."""
        left = np.ones(len(self.n), bool)
        best, near = np.full(len(self.n), np.inf), np.zeros(len(self.n), np.int64)
        i = 0
        for _ in range(len(self.n)):
            left[i] = False
            distance = self.distances(i)
            closer = left & (distance < best)
            best[closer], near[closer] = distance[closer], i
            i = int(np.where(left, best, np.inf).argmin())
            if not left[i]:
                if not left.any():
                    return
                i = int(left.argmax())
            if best[i] < np.inf:
                yield self.nodes[near[i]], self.nodes[i]

    def pairs(self) -> Iterator[tuple[bytes, bytes]]:
        """All pairs of different parts that may be linked."""
        for i in range(len(self.n)):
            for j in np.flatnonzero(self.distances(i)[i + 1:] < np.inf) + i + 1:
                yield self.nodes[i], self.nodes[j]


def compared(batches: Iterator[pd.DataFrame], every_pair: bool, percent: int) -> Iterator[pd.DataFrame]:
    """Candidate links from rows sorted by bucket."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        bucket = batch["bucket"].to_numpy()
        ends = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist()]
        rest = batch.iloc[ends[-1]:]
        yield candidates([batch.iloc[a:b] for a, b in zip(ends, ends[1:], strict=False)], every_pair, percent)
    if rest is not None:
        yield candidates([rest], every_pair, percent)


def candidates(buckets: list[pd.DataFrame], every_pair: bool, percent: int) -> pd.DataFrame:
    found = {(min(pair), max(pair)) for rows in buckets if len(rows) > 1
             for pair in (Bucket(rows, percent).pairs() if every_pair else Bucket(rows, percent).tree())}
    return pd.DataFrame(sorted(found), columns=["a", "b"])


def shared_buckets(sets: DataFrame) -> DataFrame:
    """``bucket, node`` for buckets of two sets or more; of buckets with the same members one stays.

    A bucket of more than BLOCK sets becomes one for each pair of its blocks.
    """
    places = sets.select("node", F.explode("bands").alias("key"))
    member = F.xxhash64("node")
    buckets = (places.groupBy("key")
               .agg(F.count("*").alias("m"), F.bit_xor(member).alias("x"), F.sum(F.shiftright(member, 24)).alias("s"))
               .where("m > 1").groupBy("m", "x", "s").agg(F.min("key").alias("key")))
    blocks = F.ceil(F.col("m") / BLOCK).cast("int")
    own = F.pmod(member, F.col("blocks")).cast("int")
    pair = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (places.join(buckets.select("key", blocks.alias("blocks")), "key")
            .select("key", "node", own.alias("own"), pair)
            .select("node", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) that are linked directly or through others.

    Two documents are linked if their sets of 5-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths.  Returns ``doc_id, of_text, n_shingles,
    component_id, kept, first``: ``of_text`` is ``xxhash64(text)``,
    ``component_id`` the smallest id of the group, ``kept`` whether it is the
    document's own.  ``first`` marks one text per group, also where ids repeat.

    Null texts and texts without words have no shingles and form groups of
    their own.  Null ids never name a group, unless it has no other.  Repeated
    rows are each returned; other columns are left out.
    """
    describe = F.pandas_udf(described, "n int, node binary, bands array<long>, sketch binary")

    @F.pandas_udf("boolean")
    def are_linked(first: pd.Series, second: pd.Series) -> pd.Series:
        return linked(first, second, percent)

    rows = materialize(docs.select("doc_id", F.xxhash64("text").alias("of_text"), describe("text").alias("set"))
                       .select("doc_id", "of_text", "set.*"), "shingle-sets")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "of_text")
    sets = rows.where("n > 0").groupBy("node").agg(F.min(F.struct(place.alias("place"), "n", "bands", "sketch")).alias("one"))
    sets = materialize(sets.select("node", "one.*"), "distinct-sets")
    buckets = materialize(shared_buckets(sets), "buckets")

    def links(parts: DataFrame, every_pair: bool) -> DataFrame:
        """Candidate pairs of sets in different parts."""
        members = buckets.join(parts, "node")
        if every_pair:
            mixed = members.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
            members = members.join(mixed.where("low <> high").select("bucket"), "bucket")
        return (members.join(sets.select("node", "n", "sketch"), "node")
                .repartition("bucket").sortWithinPartitions("bucket")
                .mapInPandas(lambda batches: compared(batches, every_pair, percent), "a binary, b binary").distinct())

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are linked."""
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        chosen = sets.join(ends, "node").select("node", "place.doc_id", "place.of_text")
        texts = (docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash"))
                 .join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("of_text")))
                 .groupBy("node").agg(F.first("text").alias("text")))
        first, second = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        return pairs.join(first, "a").join(second, "b").where(are_linked("text_b", "text_a")).select("a", "b")

    tried = materialize(links(sets.select("node", F.col("node").alias("part")), False), "tree-links")
    found = materialize(confirmed(tried), "confirmed-links")
    roots = connected_components(found)
    parts = sets.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("part"))
    more = materialize(links(parts, True).join(tried, ["a", "b"], "left_anti"), "other-links")
    if not more.isEmpty():
        ends = (confirmed(more).join(parts.select(F.col("node").alias("a"), F.col("part").alias("x")), "a")
                .join(parts.select(F.col("node").alias("b"), F.col("part").alias("y")), "b"))
        merged = connected_components(ends.select(F.col("x").alias("a"), F.col("y").alias("b")))
        parts = (parts.join(merged.select(F.col("node").alias("part"), "root"), "part", "left")
                 .select("node", F.coalesce("root", "part").alias("part")))

    groups = sets.select("node", "place").join(parts.withColumnRenamed("part", "root"), "node")
    heads = groups.groupBy("root").agg(F.min("place").alias("head"))
    named = groups.join(heads, "root").select("node", "head")
    joined = rows.select("doc_id", "of_text", "n", "node").join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return joined.select("doc_id", "of_text", F.col("n").cast("long").alias("n_shingles"),
                         component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
                         (F.col("node").isNull() | (place == F.col("head"))).alias("first"))


def keep_first(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of ``near_duplicates``, with all its columns; rows alike in id and text count as one."""
    firsts = (near_duplicates(docs, percent).where("first").select(F.col("doc_id").alias("id"), F.col("of_text").alias("hash"))
              .distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       F.xxhash64("text").alias("of_text"))
    return (rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("of_text") == F.col("hash")))
            .groupBy("doc_id", "of_text").agg(F.first("row").alias("row")).select("row.*"))
