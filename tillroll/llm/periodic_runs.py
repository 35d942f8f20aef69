"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` that is at least
``TIMES`` periods and ``LEAST`` words long and cannot be extended. Every run
repeats a Lyndon word, which is the longest one from its start under one of
the two orders of the words. Lyndon arrays under both orders, from the first
phase of suffix sorting by grouping, therefore name all candidates; comparing
onwards and backwards from a candidate gives its run.

Only words that can lie in a run are sorted: three words in a row within a run
occur ``OFTEN`` times in the text at least. Counting them in a hashed table can
only count too many, so no run is lost.

Defined cases: a NULL or empty text has no words and no runs; a text of any
length is handled whole; repeated rows give repeated results; an empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.lyndon import lyndon_lengths
from tillroll.llm.runtime import ship_package
from tillroll.llm.shingles import slices

#: A run has at least this many periods and words.
TIMES, LEAST = 4, 6
#: How often three consecutive words of a run occur in its text at least.
OFTEN = min(TIMES - 1, max(LEAST, TIMES) - 2)

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
_FACTORS = np.random.default_rng(11).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two equally long arrays are the same."""
    done, step = 0, 16
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return len(a)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and then period."""
    found = set()
    at = np.arange(len(words))
    for order in (words, -words):
        root = np.array(lyndon_lengths(order.tolist()), np.int64)
        # A run holds its Lyndon word TIMES - 1 times in a row after its first word.
        likely = (at + (TIMES - 1) * root <= len(words)) & (words[np.minimum(at + root, len(words) - 1)] == words)
        for k in range(1, TIMES - 1):
            likely &= root[np.minimum(at + k * root, len(words) - 1)] == root
        reached: dict[int, int] = {}
        for i in np.flatnonzero(likely).tolist():
            q = int(root[i])
            if i + q <= reached.get(q, 0):
                continue  # within the run found last for this period
            start = i - _agree(words[:i][::-1], words[q : i + q][::-1])
            end = i + q + _agree(words[i : len(words) - q], words[i + q :])
            reached[q] = end
            if end - start >= max(LEAST, TIMES * q):
                found.add((start, end - start, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Begin and end of every stretch of words that may hold runs."""
    if len(words) < LEAST:
        return np.empty((0, 2), np.int64)
    parts = (words[:-2], words[1:-1], words[2:], doc[:-2])
    mixed = sum((part.astype(np.uint64) * factor for part, factor in zip(parts, _FACTORS)), np.uint64(0))
    bits = max(16, int(8 * len(words)).bit_length())
    place = (mixed >> np.uint64(64 - bits)).astype(np.int64)
    frequent = (np.bincount(place, minlength=1 << bits)[place] >= OFTEN) & (doc[:-2] == doc[2:])
    edge = np.diff(np.concatenate([[0], frequent.view(np.int8), [0]]))
    spans = np.column_stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 2])
    return spans[spans[:, 1] - spans[:, 0] >= LEAST]


def _slice_runs(part: pa.RecordBatch) -> pa.RecordBatch:
    lists = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
    solid = pc.not_equal(lists.flatten(), "")
    flat = lists.flatten().filter(solid)
    upto = np.concatenate([[0], np.cumsum(solid.to_numpy(zero_copy_only=False), dtype=np.int64)])
    first = lists.offsets.to_numpy()
    bounds = upto[first - first[0]]
    codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(part)), np.diff(bounds))
    runs: list[list[dict]] = [[] for _ in range(len(part))]
    change = np.zeros(len(codes) + 1, np.int64)
    for begin, end in _stretches(codes, doc).tolist():
        owner = int(doc[begin])
        for start, length, period in find_runs(codes[begin:end]):
            change[begin + start + period] += 1
            change[begin + start + length] -= 1
            runs[owner].append({"start": begin + start - int(bounds[owner]), "length": length, "period": period})
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept)))
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(runs, _ARROW_RUNS), pc.binary_join(collapsed, " ")],
        names=["doc_id", "n_words", "runs", "collapsed"],
    )


def _batch_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            yield _slice_runs(part)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its number of words,
    its ``runs`` by start and period, and the text ``collapsed``: of each run
    only the first period stays, and one space parts the words."""
    ship_package(docs.sparkSession)
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType()),
    ])
    return docs.select("doc_id", "text").mapInArrow(_batch_runs, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """Per document of ``periodic_runs``: the number of runs, the longest one
    (ties: smallest start, then period) with its length in thousandths of its
    period, and digests of all runs and of the collapsed text."""
    longest = F.element_at(
        F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("q")))), 1
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("top", F.when(F.size("runs") > 0, longest))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.s").alias("start"), (-F.col("top.l")).alias("length"),
        F.col("top.q").alias("period"), F.expr("-1000 * top.l div top.q").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
