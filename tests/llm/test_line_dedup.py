"""Repeated passages are kept once and nothing else is touched."""

import random

from reelspark.llm.line_dedup import LEAST_CHARS, line_runs, remove_repeated_passages
from tests.llm.conftest import sentence


def test_runs_cover_all_lines_wherever_they_stand():
    lines = [f"line {i * i}" for i in range(200)]
    runs = list(line_runs(lines))
    assert {i for start, n in runs for i in range(start, start + n)} == set(range(200))
    assert len(set(runs)) == len(runs) <= 2 * len(lines)
    assert all(len("\n".join(lines[start:start + n])) >= LEAST_CHARS for start, n in runs)
    assert {(start + 1, n) for start, n in runs} <= set(line_runs(["new", *lines]))


def test_passages_stay_in_their_first_place_only(docs, corpus):
    found = remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    rows = found.collect()
    assert len(rows) == len(corpus)
    before = {(i, text) for i, text, *_ in corpus}
    cut = [r for r in rows if r.lines_removed]
    assert {r.doc_id for r in cut} >= set(range(41, 48))
    assert all((r.doc_id, r.text) in before for r in rows if not r.lines_removed)
    original = {i: text for i, text, *_ in corpus if i != 7}
    passage = original[40].split("\n")[1:-1]
    for r in cut:
        lines = original[r.doc_id].split("\n")
        assert len(r.text.split("\n")) == len(lines) - r.lines_removed or not r.text
        assert set(lines) - set(r.text.split("\n")) <= {*passage, ""}
    assert {r.text for r in rows if r.doc_id == 40} == {original[40]}


def test_copies_become_empty_and_no_rows_stay_none(spark, no_docs):
    text = "\n".join(f"a line of some words, number {i}" for i in range(9))
    rows = {r.doc_id: r.text for r in remove_repeated_passages(
        spark.createDataFrame([(3, text), (1, text), (2, text + "!")], "doc_id long, text string")).collect()}
    assert rows[1] == text and rows[3] == "" and 0 < len(rows[2]) < len(text)
    assert remove_repeated_passages(no_docs).count() == 0


def test_passages_go_up_to_their_edges(spark):
    """Passages of one to six lines, some short, between lines of their own."""
    rng, rows, left = random.Random(8), [], {}
    for n in range(1, 7):
        passage = [sentence(rng, rng.choice([60, 60, 1])) for _ in range(n - 1)] + [sentence(rng, 60)]
        rng.shuffle(passage)
        for copy in range(5):
            before, after = ([sentence(rng, 12) for _ in range(rng.randint(1, 3))] for _ in range(2))
            rows.append((len(rows), "\n".join([*before, *passage, *after])))
            left[rows[-1][0]] = "\n".join([*before, *(passage if copy == 0 else []), *after])
    # A single line keeps its place; so does a column of equal short lines in its only text.
    alone = sentence(rng, 60)
    rows += [(100, alone), (101, f"one\n{alone}\ntwo"), (102, alone), (103, "0\n" * 30)]
    left |= {100: alone, 101: "one\ntwo", 102: alone, 103: "0\n" * 30}
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == left
    lines = {i: text.count("\n") - left[i].count("\n") for i, text in rows}
    assert {r.doc_id: r.lines_removed for r in found} == lines


def test_nothing_is_left_of_exact_copies(spark):
    """Texts of any number of lines, long and short, whatever their last line is."""
    rng = random.Random(3)
    texts = ["\n".join(sentence(rng, rng.choice([1, 3, 40])) for _ in range(n)) for n in range(2, 12) for _ in range(6)]
    texts += ["ka\nlo", "mi\n\nre"]
    rows = [(i, text) for i, text in enumerate(texts * 2)]
    found = {r.doc_id: r.text for r in remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: text if i < len(texts) else "" for i, text in rows}
