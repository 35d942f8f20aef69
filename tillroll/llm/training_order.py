"""Token sequences in training order, in files of records of one length.

Every document's ids are cut into sequences of a fixed length, and a keyed
permutation gives each sequence its global slot: a Feistel network shuffles
the numbers below a power of four, and a number that lands outside the
corpus walks on along its cycle until it lands inside. The slot thus follows
from key and number alone, without sorting the corpus at random.

A shard holds consecutive slots. Its file is nothing but records of one
stride, so a reader resumes at any slot by seeking to ``offset`` and reads
on sequentially. Spark's text writer writes the files: they are committed
whole, to any storage that Spark writes to, and a line feed ends each record.

Defined cases: a NULL or empty text has no sequence; the last sequence of a
document is filled up with the greatest value of an id's bytes; rows that repeat a document are
sequences of their own; an empty table writes no shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import library_encoder, vocabulary_bytes
from tillroll.llm.runtime import ship_package, stage
from tillroll.operators.ordered import checkpoint_dir

ROUNDS = 4


def id_type(vocabulary_size: int) -> np.dtype:
    """How ids are written, lowest byte first: two bytes if they hold every id
    and one more value, else four. The greatest value fills up sequences."""
    return np.dtype("<u2" if vocabulary_size < 2**16 else "<u4")


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Deal files to tasks alike within this block, also after executors are
    lost: Spark would otherwise cut files by the number of cores it has left."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A well-spread function of 64-bit numbers and a key."""
    with np.errstate(over="ignore"):
        x = (x + np.uint64(key & (2**64 - 1))) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. size-1 takes each of ``numbers``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (_mix(right, key * ROUNDS + r) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def _sequences(encoder, batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Document, first token and ids of every sequence, in the order of the input."""
    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids = encoder.encode_ordinary(text or "")
            for first in range(0, len(ids), length):
                yield doc_id, first, ids[first : first + length]


def numbered(docs: DataFrame, length: int, vocabulary: str | None = None) -> DataFrame:
    """Where every sequence comes from, with the task (``part``) that cuts it
    and its ``place`` there, which number all sequences without a sort."""
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        cut = ((d, f, len(ids), part, i) for i, (d, f, ids) in enumerate(_sequences(library_encoder(content.value), batches, length)))
        while rows := list(islice(cut, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    names = ["doc_id", "first_token", "n_tokens", "part", "place"]
    return docs.select("doc_id", "text").mapInArrow(describe, ", ".join(f"{n} long" for n in names))


def write_shards(docs: DataFrame, path: str, counts: dict[int, int], length: int, per_shard: int, key: int,
                 vocabulary: str | None = None) -> None:
    """Write one file per shard, its records in the order of their slots.
    ``counts`` has the sequences of each task."""
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_bytes(vocabulary))
    before = dict(zip(sorted(counts), np.cumsum([0, *(counts[p] for p in sorted(counts))]).tolist()))
    size = sum(counts.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = library_encoder(content.value), TaskContext.get().partitionId(), 0
        kind = id_type(encoder.n_vocab)
        cut = (ids for _, _, ids in _sequences(encoder, batches, length))
        while ids := list(islice(cut, 1000)):
            slots = permuted(before[part] + done + np.arange(len(ids)), size, key)
            records = np.full((len(ids), length), np.iinfo(kind).max, kind)
            for record, own in zip(records, ids):
                record[: len(own)] = own
            done += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots // per_shard), pa.array(slots), pa.array([r.tobytes() for r in records], pa.binary())],
                ["shard", "slot", "record"],
            )
        if done != counts.get(part, 0):
            raise RuntimeError("the documents were dealt to other tasks than when they were counted")

    (
        docs.select("doc_id", "text").mapInArrow(place, "shard long, slot long, record binary")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("record").cast("string").alias("record"))
        .write.partitionBy("shard").option("lineSep", "\n").text(path)
    )


def read_record(file, slot: int, length: int, per_shard: int, kind: np.dtype = np.dtype("<u2")) -> np.ndarray:
    """The ids of one slot from its shard's open file; ``kind`` as ``id_type`` gives it."""
    file.seek(slot % per_shard * (kind.itemsize * length + 1))
    ids = np.frombuffer(file.read(kind.itemsize * length), kind)
    return ids[ids != np.iinfo(kind).max]


def materialise(docs: DataFrame, path: str, length: int = 512, per_shard: int = 16_384, key: int = 1,
                vocabulary: str | None = None) -> DataFrame:
    """Write the corpus to ``path`` in training order and return where each
    sequence is: shard, byte offset and slot, with its document.

    The corpus is encoded twice, first to count and then to write, which is
    cheaper than keeping all ids in between. ``docs`` must therefore be read
    from files, which Spark deals to tasks alike both times.
    """
    ship_package(docs.sparkSession)
    with steady_splits(docs.sparkSession):
        found = stage(numbered(docs, length, vocabulary), "sequences")
        counts = {r.part: r["count"] for r in found.groupBy("part").count().collect()}  # one row per task
        write_shards(docs, path, counts, length, per_shard, key, vocabulary)
    stride = id_type(library_encoder(vocabulary_bytes(vocabulary)).n_vocab).itemsize * length + 1
    before = dict(zip(sorted(counts), np.cumsum([0, *(counts[p] for p in sorted(counts))]).tolist()))
    size = sum(counts.values())

    @F.pandas_udf("long")
    def slot(part: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(permuted((part.map(before) + place).to_numpy(), size, key))

    return found.withColumn("slot", slot("part", "place")).select(
        "doc_id", "first_token", "n_tokens", "slot", F.floor(F.col("slot") / per_shard).alias("shard"),
        (F.col("slot") % per_shard * stride).alias("offset"),
    )


def training_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole documents table in training order, written to a new folder
    beside the session's checkpoints."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return materialise(docs, f"{checkpoint_dir(spark)}/training-order-{uuid.uuid4().hex}")
