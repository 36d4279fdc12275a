"""Language identification with averaged subword embeddings and a linear softmax.

Subwords are hashed n-grams of UTF-8 bytes inside words.  The model is trained
by stochastic gradient descent on a bounded sample of labelled text.  Documents it was
not trained on calibrate its confidence and tell how many subwords of a learned
language may be new, so that texts in other languages are rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS, SIZES, DIMENSIONS = 16, (2, 3, 4), 16
BLOCK = 1 << 16
LETTER = regex.compile(r"\p{L}")

#: 0 for ASCII bytes that are no letters: they end a word.
IN_WORD = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def subwords(text: str) -> np.ndarray:
    """Buckets of the n-grams of a lower-case text; an n-gram may start and end at a word's edge."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    data = np.where(IN_WORD[data], data, 32).astype(np.uint32)
    inside, found = data != 32, []
    for n in SIZES:
        count = len(data) - n + 1
        if count < 1:
            continue
        code, whole = np.full(count, n, np.uint32), np.ones(count, bool)
        for i in range(n):
            code = code * np.uint32(0x01000193) ^ data[i:i + count]
            if 0 < i < n - 1:
                whole &= inside[i:i + count]
        whole &= inside[:count] | inside[n - 1:]
        code = (code[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        found.append(code)
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """``weights`` holds, for each bucket, its embedding's contribution to every language.

    ``seen`` marks the buckets of the training texts; at a share of ``most_new`` others, a
    text is as likely as not in a language that was not learned.
    """

    languages: list[str]
    weights: np.ndarray
    seen: np.ndarray
    temperature: float = 1.0
    most_new: float = 1.0

    def look(self, text: str) -> tuple[np.ndarray, float]:
        """The logits of a text, and the share of its subwords that are new."""
        total, n, new = np.zeros(len(self.languages)), 0, 0
        for start in range(0, len(text), BLOCK):
            found = subwords(text[start:start + BLOCK])
            total += self.weights[found].sum(axis=0, dtype=np.float64)
            n += len(found)
            new += int((~self.seen[found]).sum())
        return total / max(n, 1), new / max(n, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated confidence, and whether to reject the text."""
        if not self.languages or not text or not LETTER.search(text):
            return "und", 0.0, True
        logits, new = self.look(text)
        p = softmax(logits / self.temperature)
        best = int(p.argmax())
        score = float(p[best]) / (1 + (new / self.most_new) ** 4)
        return self.languages[best], score, score < 0.5


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[list[str]], labels: list[str], epochs: int = 8, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit embeddings and classifier by gradient steps on one piece of a text at a time.

    Every fifth text only serves to calibrate: the mean confidence in its pieces is to equal the
    share that is right, and three times as many new subwords as in nearly all of them are too many.
    """
    languages = sorted(set(labels))
    seen = np.zeros(1 << BUCKET_BITS, bool)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), seen)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    wanted = np.searchsorted(languages, labels)
    examples = []
    for i, pieces in enumerate(texts):
        if i % 5 or len(texts) < 10:
            for piece in pieces:
                ids, counts = np.unique(subwords(piece), return_counts=True)
                examples.append((ids, counts / max(counts.sum(), 1), wanted[i]))
                seen[ids] = True
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(examples)):
            ids, share, label = examples[i]
            mean = share @ table[ids]
            error = softmax(mean @ output)
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            table[ids] -= step * len(ids) ** 0.5 * np.outer(share, back)
    table[~seen] = 0
    model = LanguageModel(languages, (table @ output).astype(np.float32), seen)
    held = [(*model.look(piece), wanted[i]) for i in range(0, len(texts), 5) for piece in texts[i]]
    logits, new, truth = (np.array(column) for column in zip(*held, strict=True))
    right = ((logits.argmax(axis=1) == truth).sum() + 1) / (len(held) + 2)
    gaps = {t: abs(softmax(logits / t).max(axis=1).mean() - right) for t in np.geomspace(0.02, 5, 80)}
    model.temperature = float(min(gaps, key=gaps.get))
    model.most_new = max(0.1, 3 * float(np.quantile(new, 0.99)))
    return model


def may_teach() -> Column:
    """Documents whose id's checksum is no multiple of five; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def fit(docs: DataFrame, per_language: int = 500, long_piece: int = 2000, short_piece: int = 60) -> LanguageModel:
    """Train on about ``per_language`` labelled documents of each ``lang``, chosen by a hash of their id.

    Each gives a piece of ``long_piece`` and one of ``short_piece`` characters
    from a hashed position, so the sample is bounded however long texts are and
    short texts are learned too.
    """
    known = docs.where(may_teach() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = known.groupBy("lang").count().collect()
    unit = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    rates = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])]) \
        if counts else F.create_map(F.lit(""), F.lit(0.0))

    def piece(size: int, salt: int) -> Column:
        start = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.greatest(F.length("text") - size, F.lit(0)) + 1) + 1
        return F.substring("text", start.cast("int"), F.lit(size))

    rows = (known.where(unit < F.element_at(rates, F.col("lang")))
            .select("doc_id", "lang", piece(long_piece, 1).alias("long"), piece(short_piece, 2).alias("short"))
            .collect())
    rows.sort(key=lambda row: (row["doc_id"], row["long"], row["lang"]))
    pieces = [[piece for piece in (row["long"], row["short"]) if LETTER.search(piece)] for row in rows]
    return train([some for some in pieces if some], [row["lang"] for row, some in zip(rows, pieces, strict=True) if some])


def identifier(model: LanguageModel) -> Callable[[str], Column]:
    """A column function: the text's ``lang``, ``score`` and whether it is ``rejected``."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def identify(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in text], columns=["lang", "score", "rejected"])

    return identify


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents and predict the language of every whole text.

    Only ``text`` and ``lang`` of documents that :func:`may_teach` are learned
    from.  Returns ``doc_id, held_out, lang_pred, score, rejected``.  A text that
    is null or has no letter is ``und``, with score 0, and rejected; so is every
    text when there is no label to learn.  A row without id teaches nothing and
    is not held out.  Repeated rows are predicted each; other columns are unused.
    """
    found = identifier(fit(docs))("text")
    return (docs.select("doc_id", F.coalesce(~may_teach(), F.lit(False)).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with all their columns.

    Null and empty texts and those without letters go, repeated rows stay; without any label
    to learn from, no document stays.
    """
    return docs.where(~identifier(fit(docs))("text")["rejected"])
