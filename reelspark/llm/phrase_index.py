"""A positional inverted index of texts, and the passages of test items found through it.

The index holds one posting for each word of each text: term, text and position.  Files are
sorted by term, so looking up a few terms reads few row groups.  A passage is found from its
rarest terms: their postings, moved back by the term's place in the item, meet at one start
if the passage stands there.  Only where they meet are the other words looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.sources.snapshot import materialize

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Consecutive words that make a passage; an item with fewer is one passage.
PASSAGE_WORDS = 10
#: Rarest terms of each passage whose postings are intersected first.
FIRST_TERMS = 2
#: Rarest terms of an item that stand close together in a proximity match, and how close.
NEAR_TERMS, NEAR_WORDS = 4, 50
#: Tables of up to this many rows are sent to all tasks; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000


def words(text: str | Column) -> Column:
    """The words of a text with A to Z in lower case; a null text has none."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def sized(written: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has few rows."""
    return F.broadcast(written) if written.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else written


def build_index(docs: DataFrame) -> DataFrame:
    """Write and return the postings ``term, doc, position, doc_id`` of all texts in ``docs``.

    ``doc`` numbers the rows of ``docs``, so repeated and null ids stay apart.  The end of each
    text has a posting too, with a null term and the only ``doc_id``: its position is the
    number of words.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.concat(words("text"), F.array(F.lit(None).cast("string"))).alias("terms"))
    return materialize(rows.select("doc", "doc_id", F.posexplode("terms").alias("position", "term")).select(
        "term", "doc", "position", F.when(F.col("term").isNull(), F.col("doc_id")).alias("doc_id"))
        .sortWithinPartitions("term"), "postings")


def item_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """``item, item_id, n, offset, term, freq``: the words of all items, and how often the index has them."""
    numbered = items.select("item_id", "text").distinct().select(
        F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("string").alias("item_id"),
        words("text").alias("terms"))
    terms = materialize(numbered.select("item", "item_id", F.size("terms").alias("n"),
                                        F.posexplode("terms").alias("offset", "term")), "item-terms")
    counts = (index.select("term").join(sized(terms.select("term").distinct()), "term", "left_semi")
              .groupBy("term").agg(F.count("*").alias("freq")))
    return materialize(terms.join(counts, "term", "left").fillna(0, ["freq"]), "item-terms")


def first_terms(terms: DataFrame, length: int) -> DataFrame:
    """``item, n, offset, term``: the rarest terms of each passage whose words all occur."""
    ahead = Window.partitionBy("item").orderBy("offset").rowsBetween(0, length - 1)
    passage = F.array_sort(F.collect_list(F.struct("freq", "offset", "term")).over(ahead)).alias("passage")
    return (terms.select("item", "n", "offset", passage)
            .where((F.col("offset") <= F.greatest(F.col("n") - length, F.lit(0))) & (F.col("passage")[0]["freq"] > 0))
            .select("item", "n", F.inline(F.slice("passage", 1, FIRST_TERMS)))
            .select("item", "n", "offset", "term").distinct())


def phrase_matches(index: DataFrame, terms: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """``doc, item_id, start, n_words``: the longest runs of words that a text shares with an item.

    A run has ``length`` words at least, or all words of a shorter item.
    """
    start = F.col("position") - F.col("offset")
    met = materialize(
        index.select("term", "doc", "position").join(sized(materialize(first_terms(terms, length), "first-terms")), "term")
        .groupBy("doc", "item", start.alias("start")).agg(F.count("*").alias("met"), F.first("n").alias("n"))
        .where(F.col("met") >= F.least(F.lit(FIRST_TERMS), F.lit(length), F.col("n"))).select("doc", "item", "start"),
        "phrase-starts")
    # The other words are looked up in the texts of these starts only.
    wanted = (met.join(sized(terms), "item")
              .select("doc", "item", "item_id", "n", "start", "offset", "term", (F.col("start") + F.col("offset")).alias("position")))
    there = (index.where("term IS NOT NULL").select("term", "doc", "position")
             .join(sized(materialize(met.select("doc").distinct(), "phrase-texts")), "doc", "left_semi"))
    found = there.join(wanted.hint("shuffle_hash"), ["doc", "position", "term"])
    along = Window.partitionBy("doc", "item", "start").orderBy("offset")
    return (found.withColumn("run", F.col("offset") - F.row_number().over(along))
            .groupBy("doc", "item", "item_id", "start", "n", "run")
            .agg(F.min("position").alias("first"), F.count("*").cast("int").alias("n_words"))
            .where(F.col("n_words") >= F.least(F.lit(length), F.col("n")))
            .select("doc", "item_id", F.col("first").alias("start"), "n_words"))


def proximity_matches(index: DataFrame, terms: DataFrame, within: int = NEAR_WORDS) -> DataFrame:
    """``doc, item_id``: the items whose rarest terms stand in a text within ``within`` words, in any order.

    They show passages that were reworded.  An item with a rare term that no text has can't match.
    """
    rarest = Window.partitionBy("item").orderBy("freq", "term")
    chosen = (terms.select("item", "item_id", "term", "freq").distinct().withColumn("rank", F.row_number().over(rarest))
              .where(F.col("rank") <= NEAR_TERMS))
    needed = chosen.groupBy("item").agg(F.count("*").alias("needed"), F.min("freq").alias("least")).where("least > 0")
    chosen = materialize(chosen.join(needed, "item").select("item", "item_id", "term", "needed"), "near-terms")
    ahead = Window.partitionBy("doc", "item").orderBy("position").rangeBetween(0, within - 1)
    return (index.select("term", "doc", "position").join(sized(chosen), "term")
            .withColumn("near", F.size(F.collect_set("term").over(ahead)))
            .where("near = needed").select("doc", "item_id").distinct())


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The words of each text that stand in a passage shared with any item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are left
    out.  Returns one row for each row of ``docs``: ``doc_id, n_words, n_hit`` (words inside
    shared passages), ``items`` (sorted ids of their items, as strings) and ``near_items``
    (items whose rarest terms stand close together).

    Null and empty texts have no words, and null and empty items no passages.  Repeated rows
    and repeated or null ids of ``docs`` count each.  Repeated items count once; the passages of
    an item without an id are hit, but the item isn't listed.
    """
    index = build_index(docs)
    terms = item_terms(index, items)
    found = materialize(phrase_matches(index, terms), "phrase-matches")
    hit = (found.select("doc", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n_words") - 1)).alias("at"))
           .distinct().groupBy("doc").agg(F.count("*").alias("n_hit")))
    listed = found.groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    near = proximity_matches(index, terms).groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("near_items"))
    none = F.array().cast("array<string>")
    return (index.where("term IS NULL").select("doc", "doc_id", F.col("position").cast("long").alias("n_words"))
            .join(hit, "doc", "left").join(listed, "doc", "left").join(near, "doc", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))
