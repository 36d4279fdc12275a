"""Exact removal of long byte strings that occur more than once in a corpus.

Every window of LENGTH bytes is known by its anchor: the 64-byte string in it
with the least hash.  Equal windows have equal anchors, so repeats are only
looked for among the surroundings of one anchor.  Shorter anchors would be fewer,
but common words repeat them by chance.

Surroundings that are equal as a whole repeat all their windows.  The others,
where a repeat begins or ends, are joined to texts whose suffixes are sorted.
Breadth-first backward extension on the Burrows-Wheeler transform then finds the
common prefixes of neighbouring suffixes by increasing length and stops at
LENGTH: what is still undivided there is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.llm.hashing import INVERSE, as_bytes, mix, powers, prefix_hashes, signed, span_hashes
from reelspark.sources.snapshot import materialize

LENGTH, ANCHOR = 200, 64
#: Bytes whose suffixes are sorted together, and the most for the surroundings of one anchor.
TOGETHER, CROWDED = 1 << 18, 6 << 20

NO_ID = -(1 << 63)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, surroundings, low, high`` of a byte array: windows starting at ``low .. high`` have
    the anchor, and equal surroundings hashes mean equal bytes around it."""
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    prefix, span, places = prefix_hashes(data), LENGTH - ANCHOR + 1, len(data) - ANCHOR + 1
    hashes = prefix[ANCHOR:] - prefix[:-ANCHOR]
    hashes *= powers(INVERSE, places)
    # Hash above, position below: the least value is the leftmost of the least hashes.
    ranked = np.full(-(-places // span) * span, np.iinfo(np.uint64).max, np.uint64)
    ranked[:places] = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(places, dtype=np.uint64)
    blocks = ranked.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(back[:windows], ahead[span - 1:span - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    high = np.concatenate([low[1:] - 1, [windows - 1]])
    at = at[low]
    around = mix(span_hashes(prefix, low, high + LENGTH) + (at - low).astype(np.uint64))
    return signed(mix(hashes[at])), signed(around), low, high


def suffix_order(symbols: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Suffixes in order and the rank of each, by doubling the length they are compared on; also
    the ranks on the last such length up to ``most``, and that length."""
    n, length, base = len(symbols), 1, int(symbols.max()) + 2
    key = symbols + 1
    if base < 1 << 15:  # four symbols fit into one key
        length, padded = 4, np.append(key, [0, 0, 0])
        key = ((padded[:-3] * base + padded[1:-2]) * base + padded[2:-1]) * base + padded[3:]
    order = np.argsort(key)
    rank = np.zeros(n, np.int64)
    rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
    short, compared = (rank.copy(), length) if length <= most else (np.zeros(n, np.int64), 0)
    while rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key)
        key = key[order]
        rank[order[0]] = 0
        rank[order[1:]] = np.cumsum(key[1:] != key[:-1])
        length *= 2
        if length <= most:
            short, compared = rank.copy(), length
    return order, rank, short, compared


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> np.ndarray:
    """For the joined texts, each followed by an end mark: whether the ``length`` bytes from a place
    on start anywhere else too.

    Two neighbours in suffix order part within ``l + 1`` bytes if they begin with
    different bytes or if, among the suffixes between their continuations, two
    neighbours part within ``l``.  Level by level, this extends all intervals of
    equal prefixes backwards by every byte at once.  The first intervals are
    those of the longest prefixes that sorting has compared on the way.
    """
    joined = np.frombuffer(b"".join(text + b"\0" for text in texts), np.uint8).astype(np.int64) + len(texts)
    joined[np.cumsum([len(text) + 1 for text in texts]) - 1] = np.arange(len(texts))
    order, rank, short, level = suffix_order(joined, length)
    follows = rank[(order + 1) % len(order)]
    parted = np.ones(len(order), bool)
    parted[1:] = short[order[1:]] != short[order[:-1]]
    together = np.flatnonzero(~parted)
    same = joined[order[together]] == joined[order[together - 1]]
    parted[together[~same]], together = True, together[same]
    before, after = follows[together - 1], follows[together]
    for _ in range(length - max(level, 1)):
        if not len(together):
            break
        count = np.cumsum(parted, dtype=np.int32)
        now = count[after] > count[before]
        parted[together[now]] = True
        together, before, after = together[~now], before[~now], after[~now]
    found = np.zeros(len(order), bool)
    found[order[together]] = found[order[together - 1]] = True
    return found


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """``[start, end)`` of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each anchor of each text."""
    for batch in batches:
        out = []
        for key, of_text, text in batch[["key", "of_text", "text"]].itertuples(index=False):
            anchor, around, low, high = anchors(as_bytes(text))
            out.append(pd.DataFrame({"anchor": anchor, "around": around, "key": key, "of_text": of_text,
                                     "low": low, "high": high}))
        yield pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["anchor", "around", "key", "of_text",
                                                                                 "low", "high"])


def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with the ones before and after it in order of anchor and surroundings.

    ``sure`` rows have equal surroundings next to them; ``open`` rows must be
    looked at closely, or serve as what others are compared with.  The first and
    the last row of a task may have neighbours in another, so they stay open.
    """
    def marked(rows: pd.DataFrame, first: bool, last: bool) -> pd.DataFrame:
        anchor, around = rows["anchor"].to_numpy(), rows["around"].to_numpy()
        alike = anchor[1:] == anchor[:-1]
        equal, differs = alike & (around[1:] == around[:-1]), alike & (around[1:] != around[:-1])
        rows = rows.assign(sure=np.append(equal, False) | np.append(False, equal),
                           open=np.append(differs, last) | np.append(first, differs))
        rows = rows.iloc[0 if first else 1:len(rows) if last else len(rows) - 1]
        return rows.loc[rows["sure"] | rows["open"], ["key", "of_text", "anchor", "low", "high", "sure", "open"]]

    held, first = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(rows) > 2:
            yield marked(rows, first, False)
            held, first = rows.iloc[-2:], False
        else:
            held = rows
    if held is not None:
        yield marked(held, first, True)


def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around the open anchors of each text."""
    for batch in batches:
        out = []
        for key, of_text, text, marks in batch[["key", "of_text", "text", "marks"]].itertuples(index=False):
            data = text.encode()
            out += [(m["anchor"], key, of_text, m["low"], m["sure"], data[m["low"]:m["high"] + LENGTH]) for m in marks]
        yield pd.DataFrame(out, columns=["anchor", "key", "of_text", "low", "sure", "body"])


def expanded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows among surroundings sorted by anchor, as runs of starts in their texts."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        anchor, size = rows["anchor"].to_numpy(), np.cumsum(rows["body"].map(len).to_numpy())
        done = 0
        for end in (np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist():
            if size[end - 1] - (size[done - 1] if done else 0) >= TOGETHER:
                yield repeats_of(rows.iloc[done:end])
                done = end
        held = rows.iloc[done:]
    if held is not None and len(held):
        yield repeats_of(held)


def repeats_of(rows: pd.DataFrame) -> pd.DataFrame:
    found, at, out = repeated_starts(rows["body"].tolist()), 0, []
    for key, of_text, low, sure, body in rows[["key", "of_text", "low", "sure", "body"]].itertuples(index=False):
        if not sure:
            out += [(key, of_text, low + a, low + b - 1) for a, b in runs(found[at:at + len(body)])]
        at += len(body) + 1
    return pd.DataFrame(out, columns=["key", "of_text", "low", "high"])


def windows_alone(crowd: DataFrame) -> DataFrame:
    """Repeated windows around anchors with too many surroundings to sort at once: every window is
    counted by itself."""
    starts = F.sequence(F.lit(0), F.octet_length("body") - LENGTH)
    windows = (crowd.select("anchor", "key", "of_text", "low", "sure", "body", F.explode(starts).alias("at"))
               .select("anchor", "key", "of_text", "sure", (F.col("low") + F.col("at")).alias("low"),
                       F.md5(F.substring("body", F.col("at") + 1, F.lit(LENGTH))).alias("window")))
    often = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.where("not sure").join(often, ["anchor", "window"]).select("key", "of_text", "low",
                                                                             F.col("low").alias("high"))


def without_repeats(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text without the windows that start at ``low .. high`` of its spans."""
    out = []
    for body, found in zip(text, spans, strict=True):
        data = as_bytes(body)
        if found is None or not len(found):
            out.append((len(data), 0, 0, data.tobytes()))
            continue
        edges = np.zeros(len(data) + 1, np.int64)
        for span in found:
            edges[span["low"]] += 1
            edges[span["high"] + LENGTH] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        out.append((len(data), int(gone.sum()), len(runs(gone)), data[~gone].tobytes()))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def by_document(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    return rows.groupBy("key", "of_text").agg(F.collect_list(F.struct(*columns)).alias(name))


def keyed(docs: DataFrame) -> DataFrame:
    """Texts with their identity: id and hash; rows alike in both count as places of their own."""
    def key(column: Column) -> Column:
        return F.coalesce(column.cast("long"), F.lit(NO_ID))
    return docs.select(key(F.col("doc_id")).alias("key"), F.xxhash64("text").alias("of_text"), "text")


def remove_repeated_strings(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Cut every byte of a text (``doc_id``, ``text``) that lies in a string of LENGTH bytes which also
    starts elsewhere, in the same text or another; the first place is cut too.

    Texts are read as UTF-8; matches never cross documents, and overlapping ones
    count.  Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: ``n_spans`` counts
    the maximal runs cut and ``kept`` holds the other bytes.  Null texts count as
    empty; repeated rows repeat each other's text and are each returned; other
    columns are left out.

    Anchors with more than ``crowded`` bytes of different surroundings have their
    windows counted one by one instead of sorted together.
    """
    texts = keyed(docs)
    found = texts.where(F.octet_length("text") >= LENGTH).mapInPandas(
        anchored, "anchor long, around long, key long, of_text long, low int, high int")
    # Finding the ranges takes a pass of its own; kept on disk, the anchors are worked out once.
    found.persist(StorageLevel.DISK_ONLY)
    # Ranges also split an anchor that stands in most documents.
    marks = materialize(found.repartitionByRange("anchor", "around", "of_text", "low")
                        .sortWithinPartitions("anchor", "around")
                        .mapInPandas(judged, "key long, of_text long, anchor long, low int, high int, sure boolean, "
                                     "open boolean"), "repeated-anchors")
    found.unpersist()
    near = materialize(
        texts.join(by_document(marks.where("open"), "marks", "anchor", "low", "high", "sure"), ["key", "of_text"])
        .mapInPandas(surroundings, "anchor long, key long, of_text long, low int, sure boolean, body binary"),
        "surroundings")
    large = near.groupBy("anchor").agg(F.sum(F.octet_length("body")).alias("size")).where(F.col("size") > crowded)
    sorted_ = (near.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(expanded, "key long, of_text long, low int, high int"))
    spans = (marks.where("sure").select("key", "of_text", "low", "high").unionByName(sorted_)
             .unionByName(windows_alone(near.join(large.select("anchor"), "anchor", "left_semi"))))
    cut = F.pandas_udf(without_repeats, "n_bytes long, n_removed long, n_spans long, kept binary")
    return (texts.join(by_document(spans, "spans", "low", "high"), ["key", "of_text"], "left")
            .select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), cut("text", "spans").alias("found"))
            .select("doc_id", "found.*"))
