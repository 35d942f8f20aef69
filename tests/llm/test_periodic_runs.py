"""Runs of repeated words against a brute-force search."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.lyndon import lyndon_lengths
from tillroll.llm.periodic_runs import find_runs, periodic_runs, run_summary

SCHEMA = "doc_id long, text string"


def _longest_lyndon_word(text, i):
    end = i + 1
    while end < len(text) and text[end:] > text[i:]:
        end += 1
    return end - i


def _all_runs(words):
    """Every maximal stretch in which words ``q`` apart agree, for each ``q`` that is its smallest period."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[i : end + q]
            smaller = any(stretch[k:] == stretch[:-k] for k in range(1, q))
            if end > i and len(stretch) >= max(6, 4 * q) and not smaller:
                runs.append((i, len(stretch), q))
            i = max(end, i) + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = _all_runs(words)
        repeated = {k for start, length, q in want for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == want
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)
        assert got[i]["n_words"] == len(words)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=24))
def test_lyndon_lengths(text):
    assert lyndon_lengths(text) == [_longest_lyndon_word(text, i) for i in range(len(text))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([[0], [1], [0, 1], [0, 0, 1], [2, 1]]), max_size=20))
def test_runs_of_small_alphabets(pieces):
    import numpy as np

    text = [value for piece in pieces for value in piece]
    if text:
        assert find_runs(np.array(text)) == _all_runs(text)


def test_runs_in_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "\tb  a\na a\x0ba a a c ", "x\x1cy x\x1cy x\x1cy x\x1cy x\x1cy x\x1cy"]
    for _ in range(60):
        words = []
        while len(words) < rng.randrange(5, 120):
            words += [rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 7)
        texts.append(" ".join(words))
    texts += texts[-3:]  # repeated texts
    _check(spark, texts)


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c " * 10), (2, "no run here"), (3, None)], SCHEMA)
    got = {r["doc_id"]: tuple(r)[1:6] for r in run_summary(periodic_runs(docs)).collect()}
    assert got == {1: (2, 0, 10, 2, 5000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}


def test_a_long_text_and_further_columns(spark):
    long = "word " * 50_000 + "end"
    docs = spark.createDataFrame([(1, long, "kept out")], "doc_id long, text string, runs string")
    (row,) = periodic_runs(docs).collect()
    assert [tuple(r) for r in row["runs"]] == [(0, 50_000, 1)] and row["collapsed"] == "word end"


def test_empty_table(spark):
    assert run_summary(periodic_runs(spark.createDataFrame([], SCHEMA))).collect() == []
