"""Ids and decoded text against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelspark.llm.bpe import BytePairEncoder, tokenize

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both():
    with open(FILE, "rb") as file:
        return BytePairEncoder(file.read()), Tokenizer.from_file(FILE)


def same(both, text: str) -> None:
    own, library = both
    ids = library.encode(text, add_special_tokens=False).ids
    found = own.encode(text)
    assert np.frombuffer(found, "<u4").tolist() == ids, repr(text[:80])
    assert own.decode(found) == library.decode(ids, skip_special_tokens=False)


def test_every_code_point(both):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, 0x30000, 4096):
        same(both, "a".join(points[start:start + 4096]) + "".join(points[start:start + 4096]))


@pytest.mark.parametrize("alphabet", ["ab", "aeioust ", "the in'g s", " \n\t!?.,'s09", "éàß ñ中文😀a"])
def test_random_texts(both, alphabet):
    rng = random.Random(9)
    for _ in range(400):
        same(both, "".join(rng.choices(alphabet, k=rng.randint(0, 60))))


def test_added_tokens_and_ordinary_text(both):
    same(both, "x<|endoftext|> y<|endoftext|><|endoftext|>")
    same(both, "It's the world's oldest; they'll have   spaces \n\n and UNUSUALCAPITALS1234567")


def test_rows(docs, corpus, no_docs, both):
    rows = tokenize(docs, FILE).collect()
    assert len(rows) == len(corpus)
    text = {i: t or "" for i, t, *_ in corpus if i != 7}
    for r in rows:
        if r.doc_id in text and r.doc_id is not None:
            assert r.decoded == text[r.doc_id]
            ids = both[1].encode(text[r.doc_id], add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
    assert tokenize(no_docs, FILE).count() == 0
