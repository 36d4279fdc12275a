"""Licence scans by diagonal voting.

All pairs of neighbouring words of the corpus are joined to the places of the
same pairs in short licence notices.  Hits of one notice whose offset between
document and notice agrees lie on one diagonal; neighbouring diagonals are
merged, so a few inserted or missing words do not break a match.  The words that
tell licences and their versions apart must all be there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a licence; every place where all words follow each other counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Names of versioned licences, the version words that tell them apart and those that may be missing.
VERSIONS = [
    ("apache license", "2", " 0", "apache-2.0"),
    ("gnu general public license", "2", "", "gpl-2.0"),
    ("gnu general public license", "3", "", "gpl-3.0"),
    ("gnu lesser general public license", "2 1", "", "lgpl-2.1"),
    ("gnu lesser general public license", "3", "", "lgpl-3.0"),
    ("gnu affero general public license", "3", "", "agpl-3.0"),
    ("mozilla public license", "1 1", "", "mpl-1.1"),
    ("mozilla public license", "2", " 0", "mpl-2.0"),
    ("eclipse public license", "1", " 0", "epl-1.0"),
    ("eclipse public license", "2", " 0", "epl-2.0"),
    ("boost software license", "1", " 0", "bsl-1.0"),
]

#: Parts of the Creative Commons licences in short and in full.
COMMONS = {"by": "attribution", "by sa": "attribution sharealike", "by nc": "attribution noncommercial",
           "by nd": "attribution noderivatives", "by nc sa": "attribution noncommercial sharealike",
           "by nc nd": "attribution noncommercial noderivatives"}

#: Wording of common notices, of which a part is enough if it has all words in brackets.
NOTICES = {
    **{f"licensed under the [{name}{version}]{rest}": label for name, number, rest, label in VERSIONS
       for version in (f"] [version {number}", f" v {number}", f" v{number}", f" {number}")},
    **{f"the [{name}] as published by the free software foundation either [version {number}]": label
       for name, number, _, label in VERSIONS if name.startswith("gnu")},
    **{f"licensed under [{name} {number} 0]": f"cc-{short.replace(' ', '-')}-{number}.0" for number in "34"
       for short, full in COMMONS.items() for name in (f"cc {short}", f"creative commons {full}")},
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-text",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-text",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text after lower-casing A-Z; only ASCII characters other than letters and
    digits separate words."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def notice_pairs(notices: dict[str, str]) -> list[tuple[int, str, bool, int, int, int, bool, str, str]]:
    """``(notice, label, is a phrase, pairs in it, pairs it must have, offset, must have this one, word,
    next word)`` for every pair."""
    rows = []
    for notice, (wording, label) in enumerate([*PHRASES.items(), *notices.items()]):
        words, needed, inside = [], [], False
        for word in wording.split():
            needed.append(inside and not word.startswith("["))
            inside = (inside or word.startswith("[")) and not word.endswith("]")
            words.append(word.strip("[]"))
        rows += [(notice, label, notice < len(PHRASES), len(words) - 1, sum(needed), i, needed[i + 1], *pair)
                 for i, pair in enumerate(zip(words, words[1:], strict=False))]
    return rows


def scan_licenses(docs: DataFrame, coverage: float = 0.75, drift: int = 3,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find licence phrases and notices in every whole text of ``docs`` (``doc_id``, ``text``).

    A notice matches where diagonals at most ``drift`` words apart together hold
    at least ``coverage`` of its word pairs, and all pairs inside its brackets.
    ``notices`` gives the label of each wording, in lower-case words without
    punctuation.  Returns ``doc_id, n_words, n_base,
    first_word, last_word, base_labels, labels, score``: ``n_base`` counts all
    places of the phrases and the next two columns give the first and last of
    them, counted in words from 0; ``labels`` adds those of the notices;
    ``score`` is the best coverage, 0 without any match.

    Null and empty texts have no words; rows alike in id and text are each
    returned; other columns are left out.
    """
    spark = docs.sparkSession
    pairs = spark.createDataFrame(notice_pairs(notices), "notice int, label string, phrase boolean, pairs int, "
                                  "must int, offset int, needed boolean, first string, second string")
    # The end of a text is a pair of its own, so every document has a hit.
    end = spark.createDataFrame([(-1, "", "")], "notice int, first string, second string")
    places = pairs.unionByName(end, allowMissingColumns=True).withColumn("hash", F.xxhash64("first", "second"))

    words = docs.select("doc_id", F.xxhash64("text").alias("of_text"), words_of(F.col("text")).alias("words"))
    around = F.arrays_zip(F.concat("words", F.array(F.lit(""))).alias("a"),
                          F.concat(F.slice("words", 2, F.size("words")), F.array(F.lit(""), F.lit(""))).alias("b"))
    rolling = (words.select("doc_id", "of_text", F.posexplode(around).alias("at", "pair"))
               .select("doc_id", "of_text", "at", F.col("pair.a").alias("word"), F.col("pair.b").alias("next"))
               .withColumn("hash", F.xxhash64("word", "next")))
    # Some hundred places, whatever the size of the corpus.
    hits = (rolling.join(F.broadcast(places), "hash")
            .where((F.col("word") == F.col("first")) & (F.col("next") == F.col("second"))))
    document = ["doc_id", "of_text"]
    diagonals = (hits.withColumn("diagonal", F.col("at") - F.coalesce("offset", F.lit(0)))
                 .groupBy(*document, "notice", "label", "phrase", "pairs", "must", "diagonal")
                 .agg(F.count("*").alias("rows"), F.collect_set("offset").alias("offsets"),
                      F.collect_set(F.when(F.col("needed"), F.col("offset"))).alias("sure")))

    along = Window.partitionBy(*document, "notice").orderBy("diagonal")
    apart = F.when(F.col("diagonal") - F.lag("diagonal").over(along) <= drift, 0).otherwise(1)
    band = F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0))
    bands = (diagonals.withColumn("apart", F.when(F.col("phrase"), 1).otherwise(apart))
             .withColumn("band", band)
             .groupBy(*document, "notice", "label", "phrase", "pairs", "must", "band")
             .agg(F.min("diagonal").alias("start"), F.max("rows").alias("rows"),
                  *[F.size(F.array_distinct(F.flatten(F.collect_list(offsets)))).alias(count)
                    for offsets, count in (("offsets", "held"), ("sure", "named"))]))

    share = F.col("held") / F.col("pairs")
    phrase = F.col("phrase") & (F.col("held") == F.col("pairs"))
    found = phrase | ~F.col("phrase") & (share >= coverage) & (F.col("named") == F.col("must"))
    is_end = F.col("notice") == -1

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return (bands.groupBy(*document).agg(
        F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
        F.max(F.when(is_end, F.col("rows"))).alias("copies"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        listed(F.when(phrase, F.col("label"))).alias("base_labels"),
        listed(F.when(found, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .drop("copy", "copies", "of_text"))
