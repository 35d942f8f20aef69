"""Document quality from a conditional random field over lines.

Every line is good or bad. A linear-chain model scores a line by its own
features and those of the lines before and after it, and scores each change
from good to bad. Forward and backward passes give the probability that a
line is good, and the mean over a document, weighted by line length, is the
document's quality.

The model is fitted on labelled documents whose lines all carry the
document's label. It sees nothing but the text: no id, source or language.

Defined cases: a NULL or empty text is one empty line and gets a score too;
documents without a label are scored alike; labels whose document is missing
are passed over; without any labels every score is 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.runtime import ship_package
from tillroll.llm.shingles import slices

#: Documents with at least this score pass.
THRESHOLD = 0.3
#: The model is fitted on at most this many labelled documents, drawn by a hash of the id.
FIT_DOCUMENTS = 4000
#: Of each of them, at most this many lines in a row, from a place drawn by the id.
#: Only fitting is bounded: every line of every document is scored.
FIT_LINES = 250

#: Kinds of bytes that a line's features count.
_KINDS = ("space", "lower", "upper", "digit", "stop", "mark", "sign", "high")
_KIND = np.full(256, 6, np.uint8)
_KIND[[9, 11, 12, 13, 32]] = 0
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 3
_KIND[list(b".,;:?'\"-()")] = 4
_KIND[list(b"!")] = 5
_KIND[128:] = 7


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and where each text's lines begin."""
    data = "\n".join(t or "" for t in texts.to_pylist()).encode()
    lengths = [len((t or "").encode()) + 1 for t in texts.to_pylist()]
    data = np.frombuffer(data + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    begins = np.concatenate([[0], ends[:-1] + 1])
    size = ends - begins
    kind = _KIND[data]
    counts = np.column_stack([np.add.reduceat(kind == k, begins, dtype=np.int64) for k in range(8)]).astype(np.float64)
    counts[:, 6] -= 1  # the line feed itself
    solid = kind != 0
    solid[ends] = False
    starts = solid & ~np.concatenate([[False], solid[:-1]])
    words = np.add.reduceat(starts, begins, dtype=np.int64)
    share = counts / np.maximum(size, 1)[:, None]
    last = kind[np.maximum(ends - 1, 0)]
    own = np.column_stack([
        share, np.log1p(size), np.log1p(words), (size - counts[:, 0]) / np.maximum(words, 1),
        counts[:, 6] / np.maximum(words, 1), counts[:, 5] / np.maximum(words, 1),
        (last == 4) & (size > 0), kind[begins] == 2, size == 0,
    ])
    first = np.searchsorted(begins, np.concatenate([[0], np.cumsum(lengths)]))
    return own, size, first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it;
    beyond a text's ends they are those of the line itself."""
    before = np.concatenate([own[:1], own[:-1]])
    after = np.concatenate([own[1:], own[-1:]])
    begins, ends = first[:-1], first[1:] - 1
    before[begins], after[ends] = own[begins], own[ends]
    return np.hstack([own, before, after, np.ones((len(own), 1))])


def marginals(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and the expected number of each
    change between neighbours, given each line's score for good.

    All chains advance together, the longest first, one line a step.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    active = np.searchsorted(-size, -np.arange(1, size[0] + 1), side="right") if len(size) else []
    local = np.exp(np.column_stack([-scores, scores]) / 2 - np.abs(scores)[:, None] / 2)
    jump = np.exp(change)
    ahead, back = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(active):
        at = begin[:n] + t
        reach = local[at] if t == 0 else (ahead[at - 1] @ jump) * local[at]
        ahead[at] = reach / reach.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = begin[: active[t]] + t
        onward = back[at] * local[at]
        both = ahead[at - 1][:, :, None] * jump * onward[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        onward = onward @ jump.T
        back[at - 1] = onward / onward.sum(1, keepdims=True)
    joint = ahead * back
    return joint[:, 1] / joint.sum(1), expected


def fit(own: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 150, piece: int = 64) -> Model:
    """Maximise the likelihood of the labels by gradient steps. Long documents
    count as chains of ``piece`` lines while fitting. Both labels weigh the same."""
    mean, scale = own.mean(0), own.std(0) + 1e-6
    x = with_neighbours((own - mean) / scale, first)
    size = np.diff(first)
    y = np.repeat(label, size).astype(np.float64)
    cuts = np.unique(np.concatenate([first, *[np.arange(a, b, piece) for a, b in zip(first[:-1], first[1:])]]))
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    pairs = np.ones(len(y), bool)
    pairs[cuts[:-1]] = False
    here = np.flatnonzero(pairs)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[here - 1].astype(int), y[here].astype(int)), 1)
    weights, change = np.zeros(x.shape[1]), np.zeros((2, 2))
    momentum, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, steps + 1):
        good, expected = marginals(x @ weights, cuts, change)
        slope = np.concatenate([
            x.T @ ((y - good) * share) / len(y) - 1e-3 * weights,
            ((seen - expected) / len(y) - 1e-2 * change).ravel(),
        ])
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, change = weights + move[:-4], change + move[-4:].reshape(2, 2)
    return Model(mean, scale, weights, change)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def stretch(begin: int, end: int, doc_id: int, most: int) -> slice:
    """At most ``most`` lines in a row of those from ``begin`` to ``end``."""
    begin += zlib.crc32(str(doc_id).encode()) % max(1, end - begin - most + 1)
    return slice(begin, min(end, begin + most))


def train(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS, lines_each: int = FIT_LINES) -> Model | None:
    """Fit the model on at most ``most`` labelled documents that are not held
    out, and on at most ``lines_each`` lines of each."""
    ship_package(docs.sparkSession)
    usable = labels.select("doc_id", F.col("quality").alias("label")).dropna().dropDuplicates(["doc_id"])
    usable = usable.filter(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1):
                own, _, first = line_features(piece.column("text"))
                cuts = zip(first[:-1].tolist(), first[1:].tolist(), piece.column("doc_id").to_pylist())
                rows = [own[stretch(a, b, doc_id, lines_each)].astype(np.float32).tobytes() for a, b, doc_id in cuts]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("label").cast(pa.int32()), pa.array(rows, pa.binary())],
                    ["doc_id", "label", "lines"],
                )

    rows = sample.mapInArrow(features, "doc_id long, label int, lines binary").toPandas().sort_values(["doc_id", "lines"])
    if rows.empty:
        return None
    width = line_features(pa.array([""]))[0].shape[1]
    lines = [np.frombuffer(b, np.float32).reshape(-1, width) for b in rows["lines"]]
    first = np.cumsum([0, *map(len, lines)])
    return fit(np.concatenate(lines).astype(np.float64), first, rows["label"].to_numpy())


def score(docs: DataFrame, model: Model | None) -> Column:
    """The quality of the texts of ``docs``, as a column for it."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def quality(texts):
        if model is None:
            return texts.isna() * 0.0 + 0.5
        out = [np.empty(0)]
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        for piece in slices(batch, 0):
            own, size, first = line_features(piece.column(0))
            x = with_neighbours((own - model.mean) / model.scale, first)
            good, _ = marginals(x @ model.weights, first, model.change)
            weight = size + 1.0
            out.append(np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1]))
        return type(texts)(np.concatenate(out))

    return quality(docs["text"])


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` and ``predicted`` (1: passes) of every document."""
    scored = docs.select("doc_id", score(docs, train(docs, labels)).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(score(docs, train(docs, labels)) >= THRESHOLD)


def line_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the whole documents table, learnt from the labels table."""
    return quality_report(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet")
    )
