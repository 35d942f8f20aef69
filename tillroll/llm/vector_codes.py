"""Vectors as short codes: each part of a vector is replaced by the number of
the nearest entry in a codebook for that part (product quantization).

Components become integers, so every sum and distance is exact and results do
not depend on how rows are spread over tasks. Codebooks are fitted on all
vectors in rounds: each task adds up the parts next to each entry, Spark adds
up the tasks, and the driver holds only the codebooks.

Within a batch, each dimension has a dictionary of its distinct integers. Their
squared differences to all entries are tabulated once; a part's distances are
then rows of these tables, gathered by dictionary code and added up.

Defined cases: vectors that are NULL, empty or hold NULL, NaN or infinite
components are left out, as are those whose length differs from the vector
with the smallest id; components beyond 2**16 count as 2**16, where distances
still fit a long; repeated rows count each time; fewer vectors than entries
give a smaller codebook; an empty table gives an empty result; further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.runtime import ship_package, stage

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024

#: Rows whose distances are worked out together: their table of distances stays in the processor's cache.
_ROWS = 512


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """The usable rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) with
    ``floor(scale * component)`` as components."""
    v, limit = F.col("embedding"), float(2**16)
    usable = F.coalesce((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))

    def whole(x):
        return F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x.cast("double"))) * scale)

    return vectors.where(usable).select("vec_id", "label", F.transform(v, whole).alias("v"))


def _distances(part: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First row and squared distances to all ``entries``, for some rows of ``part`` at a time."""
    tables, codes = [], []
    for d in range(part.shape[1]):
        values, code = np.unique(part[:, d], return_inverse=True)
        tables.append((values[:, None] - entries[None, :, d]) ** 2)
        codes.append(code)
    # Small sums take half the memory and time.
    if sum(int(t.max(initial=0)) for t in tables) < 2**31:
        tables = [t.astype(np.int32) for t in tables]
    for begin in range(0, len(part), _ROWS):
        total = tables[0][codes[0][begin : begin + _ROWS]]
        for table, code in zip(tables[1:], codes[1:]):
            total += table[code[begin : begin + _ROWS]]
        yield begin, total


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry (ties: the first) and its squared distance."""
    code, error = np.empty(len(part), np.int64), np.empty(len(part), np.int64)
    for begin, total in _distances(part, entries):
        best = total.argmin(axis=1)
        code[begin : begin + len(total)] = best
        error[begin : begin + len(total)] = total[np.arange(len(total)), best]
    return code, error


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(len(batch), width)


def _sums(books: list[np.ndarray], edges: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: for each part and entry, how many parts are nearest to it and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = [np.zeros(len(b), np.int64) for b in books]
        sums = [np.zeros(b.shape, np.int64) for b in books]
        for batch in batches:
            rows = _matrix(batch, edges[-1])
            for p, book in enumerate(books):
                part = rows[:, edges[p] : edges[p + 1]]
                code, _ = nearest(part, book)
                n[p] += np.bincount(code, minlength=len(book))
                order = np.argsort(code, kind="stable")
                used, first = np.unique(code[order], return_index=True)
                if len(used):
                    sums[p][used] += np.add.reduceat(part[order], first, axis=0)
        for p in range(len(books)):
            used = np.flatnonzero(n[p])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), p)), pa.array(used), pa.array(n[p][used]),
                 pa.array(list(sums[p][used]), pa.list_(pa.int64()))],
                names=["part", "entry", "n", "total"],
            )

    return run


def fit_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part, starting with the vectors of the smallest ids.

    The driver receives the start vectors and, each round, one row per entry:
    the codebooks' own size, whatever the number of vectors.
    """
    ship_package(whole.sparkSession)
    first = whole.orderBy("vec_id", "v").limit(entries).collect()
    if not first:
        return []
    width = len(first[0]["v"])
    edges = [width * p // parts for p in range(parts + 1)]
    start = np.array([r["v"] for r in first if len(r["v"]) == width], np.int64)
    books = [start[:, a:b].copy() for a, b in zip(edges, edges[1:])]
    usable = whole.where(F.size("v") == width).select("v")
    for _ in range(rounds):
        local = usable.mapInArrow(_sums(books, edges), "part long, entry long, n long, total array<long>")
        longest = max(b - a for a, b in zip(edges, edges[1:]))
        summed = local.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(d))) for d in range(longest)]).alias("total")
        )
        for r in summed.collect():
            book = books[r["part"]]
            book[r["entry"]] = [t // r["n"] for t in r["total"][: book.shape[1]]]
    return books


def encode_vectors(whole: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, the ``codes`` of all parts in order and the squared
    distance ``error`` between a vector and what its codes stand for."""
    ship_package(whole.sparkSession)
    edges = np.cumsum([0, *[b.shape[1] for b in books]]).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch, edges[-1])
            found = [nearest(rows[:, a:b], book) for a, b, book in zip(edges, edges[1:], books)]
            codes = np.stack([code for code, _ in found], axis=1)
            offsets = pa.array(np.arange(len(rows) + 1) * len(books), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.ListArray.from_arrays(offsets, pa.array(codes.reshape(-1))),
                 pa.array(sum(error for _, error in found))],
                names=["vec_id", "label", "codes", "error"],
            )

    types = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.where(F.size("v") == edges[-1]).mapInArrow(
        run, f"vec_id {types['vec_id']}, label {types['label']}, codes array<long>, error long"
    )


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return sha256(",".join(str(x) for b in books for x in b.reshape(-1).tolist()).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of the whole embeddings table, with the error of each vector and
    that of all vectors with its label."""
    whole = whole_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    books = fit_codebooks(whole)
    if not books:
        return whole.selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    coded = stage(encode_vectors(whole, books), "vector-codes")
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
