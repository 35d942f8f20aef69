"""License phrases and notices against a plain search."""

import random
import re

from tillroll.llm.license_scan import NOTICES, PHRASES, license_labels, license_scan

SCHEMA = "doc_id long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _plain(text, notices, threshold):
    """Every phrase, and every notice in every block of the text."""
    words = _words(text)
    places = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    step = max(len(_words(notice)) for _, notice in notices)
    found = set()
    for start in range(0, len(words), step):
        block = set(words[start : start + 2 * step])
        for label, notice in notices:
            share = len(block & set(_words(notice))) / len(set(_words(notice)))
            if share >= threshold:
                found.add((start, label, share))
    return len(words), sorted(places), sorted(found)


def _compare(spark, texts, notices=NOTICES, threshold=0.9):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r["doc_id"]: r for r in license_scan(docs, notices, threshold=threshold).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row = got[i]
        assert (row["n_words"], sorted(map(tuple, row["places"])), sorted(set(map(tuple, row["notices"])))) == _plain(text, notices, threshold)


def test_notices_in_running_text(spark):
    rng = random.Random(8)
    filler = [w for _, notice in NOTICES for w in notice.split()] + ["word"] * 200 + ["Lizenz", "für", "the"] * 30
    texts = [None, "", "...", "MIT License", "the mit\nLICENSE, the Apache-License", "général public license general public license"]
    for _, notice in NOTICES:
        kept = notice.split()
        for drop in range(3):
            wrapped = "\n".join(" ".join(kept[k : k + 4]) for k in range(0, len(kept), 4))
            around = [" ".join(rng.choices(filler, k=rng.randrange(90))) for _ in range(2)]
            texts.append(f"{around[0]} {wrapped} {around[1]}")
            kept.pop(rng.randrange(len(kept)))
    _compare(spark, texts + texts[-2:])


def test_any_share_of_random_words(spark):
    rng = random.Random(9)
    letters = "abcdefghijkl"
    notices = [(f"n{k}", " ".join(rng.sample(letters, rng.randrange(2, 9)))) for k in range(12)]
    texts = [" ".join(rng.choices(letters, weights=range(1, 13), k=rng.randrange(40))) for _ in range(80)]
    for threshold in (0.5, 0.75, 1.0):
        _compare(spark, texts, notices, threshold)


def test_labels(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "nothing"]
    got = license_labels(license_scan(spark.createDataFrame(list(enumerate(texts)), SCHEMA))).collect()
    assert {tuple(r) for r in got} == {
        (0, 7, 0, None, None, "", "cc-by-nc", 1.0), (1, 5, 1, 3, 3, "mit", "mit", 1.0), (2, 1, 0, None, None, "", "", 0.0)
    }


def test_empty_table(spark):
    assert license_labels(license_scan(spark.createDataFrame([], SCHEMA))).collect() == []
