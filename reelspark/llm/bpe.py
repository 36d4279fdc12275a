"""Exact byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has exactly one possible last token: the token that ends
there and can follow the last token of what is before it.  Two tokens can stand
side by side if merging never joins pieces across their border.  An automaton
over the vocabulary finds the tokens that end at each byte; the pair test picks
the right one; following the last tokens back gives the ids.
"""

from __future__ import annotations

import functools
import gc
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text into words before merging.
SPACE = r"\t-\r \x85\xa0  -     　"
WORDS = regex.compile(rf" ?\p{{L}}++| ?\p{{N}}++|'(?:[stmd]|re|ve|ll)| ?[^{SPACE}\p{{L}}\p{{N}}]++"
                      rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Latest words whose ids a task remembers; as many earlier ones are kept beside them.
REMEMBERED = 150_000

#: Texts whose ids and decoded text a task holds at a time.
AT_ONCE = 100

NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for
    themselves, the others follow from code point 256 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Words(dict):
    """Ids of words as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.earlier = self.copy()
            self.clear()
        ids = self[word] = self.earlier.get(word) or self.encode(word.encode())
        return ids


class BytePairEncoder:
    """Encodes and decodes with a byte-level vocabulary in the JSON format of tokenizer files."""

    def __init__(self, source: bytes):
        spec = json.loads(source)
        letters = byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.tokens[i] = token
        for content, i in self.special.items():
            self.tokens[i] = content.encode()
        self.split = regex.compile("(" + "|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        #: For each left piece, the ranks of its merges by right piece.
        self.partners: dict[int, dict[int, int]] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = ids[left], ids[right]
            self.partners.setdefault(a, {})[b] = rank
            parts.setdefault(ids[left + right], (a, b, rank))
        self.left_edge = [self.edge(i, parts, 0) for i in range(len(self.tokens))]
        self.right_edge = [self.edge(i, parts, 1) for i in range(len(self.tokens))]
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if len(token) == 1 or i in parts:
                self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self.follows = functools.lru_cache(1 << 17)(self.can_follow)
        self.words = Words(self.encode_word)

    @staticmethod
    def edge(token: int, parts: dict, side: int) -> list[tuple[int, int]]:
        """The pieces that touch one end of a token while it is merged, each with the rank of the
        merge that takes it up."""
        pieces, until = [], NEVER
        while True:
            pieces.append((token, until))
            if token not in parts:
                return pieces
            until = parts[token][2]
            token = parts[token][side]

    def can_follow(self, first: int, second: int) -> bool:
        """Whether merging the bytes of both leaves them apart.  Of equal merges the leftmost goes
        first, so a piece of ``second`` is also lost to a merge of its own rank."""
        left_edge = self.left_edge[second]
        for a, a_until in self.right_edge[first]:
            partners = self.partners.get(a)
            if partners:
                for b, b_until in left_edge:
                    if b in partners and partners[b] < a_until and partners[b] <= b_until:
                        return False
        return True

    def encode_word(self, word: bytes) -> bytes:
        size, follows = len(word), self.follows
        # At index i, the last token of the first i + 1 bytes; the one before the word is at -1.
        last, starts = [-1] * (size + 1), [0] * size
        for end, (token, length) in self.automaton.iter(word.decode("latin-1")):
            if last[end] < 0:
                before = end - length
                if before < 0 or last[before] >= 0 and follows(last[before], token):
                    last[end], starts[end] = token, before
        ids, end = [], size - 1
        while end >= 0:
            ids.append(self.packed[last[end]])
            end = starts[end]
        ids.reverse()
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        pieces = self.split.split(text) if self.split else [text]
        return b"".join(self.packed[self.special[p]] if i % 2 else
                        b"".join(map(self.words.__getitem__, WORDS.findall(p))) for i, p in enumerate(pieces))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_file(spark: SparkSession, path: str) -> bytes:
    """A tokenizer file, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text with the byte-level ``vocabulary`` file and decode it again.

    Returns ``doc_id, n_tokens, ids, decoded``: ``ids`` holds little-endian
    unsigned 32-bit integers.  Added tokens that stand in a text are encoded as
    such.  A null text counts as empty and gives no ids; repeated rows are
    encoded each; other columns are left out.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = BytePairEncoder(source.value)
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                rows = batch.slice(start, AT_ONCE)
                ids = [bpe.encode(text or "") for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(bpe.decode, ids), pa.string())})
        # The Python process lives on for other tasks, which need the memory.
        del bpe
        gc.collect()

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                   "ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """SHA-256 digests of every document's ids and of its decoded text."""
    return tokenize(docs, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
