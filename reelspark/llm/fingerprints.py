"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an edit
changes the chunks around it and leaves the others as they were.  The
fingerprint is the set of chunk digests with their lengths; the share of one
text's bytes whose chunks also occur in the other measures containment.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.hashing import BYTE_VALUES, as_bytes

#: A chunk has at least MINIMUM bytes (more than the hash window), and at most MAXIMUM.
MINIMUM, NORMAL, MAXIMUM, WINDOW = 32, 64, 512, 32
#: Bits that must be zero at a cut: more before the normal size is reached, fewer after.
STRICT, LOOSE = np.uint32(0b111111 << 26), np.uint32(0b1111 << 26)

#: Sorts rows without an id after all others.
NO_ID = -(1 << 63)

GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: the sum of the last 32 byte values, each shifted by its age."""
    h, span = GEAR[data], 1
    while span < WINDOW:
        h[span:] += h[:-span] << np.uint32(span)
        span *= 2
    return h


def cuts(data: np.ndarray) -> list[int]:
    """Ends of the chunks of a byte array."""
    n, ends, start = len(data), [], 0
    h = gear_hashes(data)
    loose = np.flatnonzero((h & LOOSE) == 0)
    strict = loose[(h[loose] & STRICT) == 0].tolist()
    loose = loose.tolist()
    while n - start > MINIMUM:
        end = min(start + MAXIMUM, n)
        i = bisect_left(strict, start + MINIMUM)
        if i < len(strict) and strict[i] < start + NORMAL:
            end = strict[i] + 1
        else:
            i = bisect_left(loose, start + NORMAL)
            if i < len(loose) and loose[i] < end:
                end = loose[i] + 1
        ends.append(end)
        start = end
    if start < n:
        ends.append(n)
    return ends


def chunks(text: str | None) -> dict[str, int]:
    """Digest (12 hex digits) and total length of each distinct chunk of a whole text."""
    data = as_bytes(text)
    view, found, start = data.tobytes(), {}, 0
    for end in cuts(data):
        digest = xxhash.xxh64_hexdigest(view[start:end])[:12]
        found[digest] = found.get(digest, 0) + end - start
        start = end
    return found


def written(found: dict[str, int]) -> str:
    """The fingerprint as text: ``digest:length`` sorted by digest."""
    return " ".join(f"{digest}:{length}" for digest, length in sorted(found.items()))


def containment(a: dict[str, int], b: dict[str, int]) -> float:
    """Share of a's bytes in chunks that b has too; two empty texts are alike."""
    if not a:
        return float(not b)
    return sum(min(length, b[digest]) for digest, length in a.items() if digest in b) / sum(a.values())


def with_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint sorted rows of ``bucket, ahead, key, text``; each row is edited with the
    text of the row after it, and rows marked ``ahead`` only serve the one before."""
    last = None
    for batch in batches:
        out = []
        for bucket, ahead, key, text in batch[["bucket", "ahead", "key", "text"]].itertuples(index=False):
            text = text or ""
            row = (bucket, ahead, key, text, chunks(text))
            if last is not None and last[0] == bucket and not last[1]:
                out.append(edited(last, row))
            last = row
        yield pd.DataFrame(out, columns=COLUMNS)


COLUMNS = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def edited(row: tuple, after: tuple) -> tuple:
    _, _, key, text, own = row
    half = len(text) // 2
    edit = text[:len(text) - half] + after[3][:half]
    other = chunks(edit)
    return (key, len(text), hashlib.sha256(edit.encode()).hexdigest(),
            written(own), written(other), containment(own, other), containment(own, after[4]))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text of ``docs`` (``doc_id``, ``text``) and an edited copy of it.

    The edited copy replaces the second half of a text with the start of the
    next document's, in descending order of ``doc_id`` and from the last back
    to the first.  ``near_edited`` and ``near_next`` tell how much of the text
    the fingerprints find again in the edited copy and in the next document.

    Null texts count as empty; null ids come last; rows with the same id are
    ordered by their text; an empty table gives no rows; other columns are left
    out.

    Ids are cut into ranges, and the first row of each range is also sent to
    the end of the one before, so every task finds all neighbours of its rows
    and each text is shuffled once.
    """
    spark = docs.sparkSession
    keys = docs.select("text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = keys.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    splits = np.array(sorted(set(found or [])), np.int64)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splits, key.to_numpy())).astype("int32")

    tops = dict(keys.groupBy(range_of("key").alias("bucket")).agg(F.max("key")).collect())
    order = sorted(tops, reverse=True)
    before = {bucket: order[i - 1] for i, bucket in enumerate(order)}
    ends = spark.createDataFrame([(b, tops[b], before[b]) for b in order], "bucket int, top long, before int")
    # One row for each range.
    placed = keys.withColumn("bucket", range_of("key")).join(F.broadcast(ends), "bucket")
    here = F.struct("bucket", F.lit(False).alias("ahead"))
    ahead = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("ahead"))
    copies = F.when(F.col("key") == F.col("top"), F.array(here, ahead)).otherwise(F.array(here))
    return (placed.select(F.explode(copies).alias("at"), "key", "text")
            .select("at.*", "key", "text")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "ahead", F.desc("key"), F.xxhash64("text"), "text")
            .select("bucket", "ahead", "key", "text")
            .mapInPandas(with_edits, "key long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double")
            .select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), *COLUMNS[1:]))
