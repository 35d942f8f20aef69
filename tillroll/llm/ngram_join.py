"""Near duplicates by the Jaccard similarity of their word shingles, exactly.

Two documents link when their sets of five-word shingles share at least three
quarters of their union. Sets that similar must share one of their rarest
shingles, so only a prefix of each set, ordered from rare to frequent, takes
part in the join:

1. One pass counts all shingles in a table of fixed size. It orders them; a
   shared place makes a shingle look more frequent but changes no result.
2. Documents with equal sets are represented by one of them. The others are
   joined by the shingles of their prefixes. Set sizes and the positions of a
   common shingle rule out most pairs.
3. In each group of a shingle, every member is first compared with the group's
   most typical document alone, which joins large families of near copies
   without forming their pairs. Only what is not yet connected is then
   compared pair by pair, so no link between separate documents is lost.
4. Each pair is verified once, on whole sets. Hash ranges in which the sets
   differ too much in number rule a pair out before that.

Defined cases: a NULL or blank text has no shingles and no links; rows that
repeat an id count as one document with several texts; rows without an id are
returned without a component; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.runtime import ship_package, stage
from tillroll.llm.shingles import shingle_sets, slices

#: Sets link when PART * common >= WHOLE * union.
PART, WHOLE = 100, 75
#: Places of the frequency table, a power of two.
TABLE_BITS = 20
#: Prefix shingles that a task joins at once, about.
TOGETHER = 1_000_000

_ENTRY = [("key", "<u4"), ("doc", "<i8"), ("size", "<u4"), ("place", "<u4"), ("typical", "<f4"), ("family", "<i8")]


def least_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles two sets of these sizes must share to link."""
    return -(-WHOLE * (a + b) // (PART + WHOLE))


def frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents hold a shingle of each place of the table."""
    parts = 64
    width = (1 << TABLE_BITS) // parts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            for piece in slices(batch, 0):
                found = np.concatenate(shingle_sets(piece.column(0).to_pylist()))
                table += np.bincount((found >> np.uint64(64 - TABLE_BITS)).astype(np.int64), minlength=len(table))
        rows = [table[i * width : (i + 1) * width].tobytes() for i in range(parts)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(rows, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"]
        )

    schema = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    rows = sorted(summed.collect())  # the table's fixed size
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows]) if rows else np.zeros(1 << TABLE_BITS, np.int64)


def prefixes(docs: DataFrame) -> DataFrame:
    """Per document: set ``size``, a ``digest`` of the set, how ``typical``
    (frequent) its shingles are, and its ``prefix`` of rare shingles."""
    table = docs.sparkSession.sparkContext.broadcast(frequencies(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 1):
                sizes, digests, typical, rare = [], [], [], []
                for s in shingle_sets(piece.column(1).to_pylist()):
                    often = table.value[(s >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
                    first = len(s) - -(-WHOLE * len(s) // PART) + 1 if len(s) else 0
                    rare.append(s[np.lexsort((s, often))[:first]].astype("<u8").tobytes())
                    sizes.append(len(s))
                    digests.append(hashlib.sha256(s.tobytes()).digest() if len(s) else None)
                    typical.append(float(np.log(np.maximum(often, 1)).mean()) if len(s) else 0.0)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(typical, pa.float64()), pa.array(rare, pa.binary())],
                    ["doc_id", "size", "digest", "typical", "prefix"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, size long, digest binary, typical double, prefix binary"
    )


def with_typical(group: np.ndarray) -> np.ndarray:
    """Every member of every shingle's group with the group's most typical document."""
    group = group[np.lexsort((group["doc"], -group["typical"], group["key"]))]
    first = np.concatenate([[True], group["key"][1:] != group["key"][:-1]])
    head = group[np.flatnonzero(first)[np.cumsum(first) - 1]]
    return _possible(head, group)


def across_families(group: np.ndarray) -> np.ndarray:
    """All pairs of a shingle's group that are not known to be connected."""
    group = group[np.lexsort((group["family"], group["key"]))]
    cuts = np.flatnonzero(np.concatenate([[True], group["key"][1:] != group["key"][:-1], [True]]))
    open_ = group["family"][cuts[:-1]] != group["family"][cuts[1:] - 1]
    found = [np.empty((0, 2), np.int64)]
    for a, b in zip(cuts[:-1][open_], cuts[1:][open_]):
        members = group[a:b]
        for i in range(1, len(members)):
            others = members[: np.searchsorted(members["family"], members["family"][i])]
            if len(others):
                found.append(_possible(np.repeat(members[i : i + 1], len(others)), others))
        if len(found) > 10_000:
            found = [np.unique(np.concatenate(found), axis=0)]
    return np.concatenate(found)


def _possible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs whose sizes, and what follows their common shingle, still allow a link."""
    x, y = a["size"].astype(np.int64), b["size"].astype(np.int64)
    rest = np.minimum(x - a["place"], y - b["place"])
    keep = (a["doc"] != b["doc"]) & (PART * np.minimum(x, y) >= WHOLE * np.maximum(x, y)) & (rest >= least_common(x, y))
    return np.column_stack([np.minimum(a["doc"], b["doc"])[keep], np.maximum(a["doc"], b["doc"])[keep]])


def candidates(sets: DataFrame, pair: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` that ``pair`` forms in the groups of equal
    prefix shingles of ``sets`` (with a ``family`` for each document)."""
    total = sets.agg(F.sum(F.length("prefix") / 8)).first()[0] or 0
    buckets = int(total // TOGETHER) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, size, typical, family = (np.asarray(batch.column(i)) for i in range(4))
            rare = [np.frombuffer(p.as_buffer(), "<u8") for p in batch.column(4)]
            if not rare:
                continue
            count = np.array([len(r) for r in rare])
            hashes = np.concatenate(rare)
            entries = np.empty(len(hashes), _ENTRY)
            entries["key"] = hashes & np.uint64(2**32 - 1)
            entries["place"] = np.arange(len(hashes)) - np.repeat(np.cumsum(count) - count, count)
            for name, values in (("doc", doc), ("size", size), ("typical", typical), ("family", family)):
                entries[name] = np.repeat(values, count)
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            # Column by column, the repeated ids and sizes of a document compress well.
            packed = [
                pa.compress(b"".join(entries[order[cuts[i] : cuts[i + 1]]][n].tobytes() for n, _ in _ENTRY), "zstd", asbytes=True)
                for i in full
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array(np.diff(cuts)[full], pa.int64()), pa.array(packed, pa.binary())],
                ["bucket", "n", "entries"],
            )

    def unpack(n: int, packed: bytes) -> np.ndarray:
        entries, at = np.empty(n, _ENTRY), 0
        data = pa.decompress(packed, n * entries.dtype.itemsize, "zstd", asbytes=True)
        for name, kind in _ENTRY:
            entries[name] = np.frombuffer(data, kind, n, at)
            at += n * np.dtype(kind).itemsize
        return entries

    def paired(held: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(held)
        _, group, count = np.unique(entries["key"], return_inverse=True, return_counts=True)
        entries = entries[count[group] > 1]
        pairs = np.unique(pair(entries), axis=0) if len(entries) else np.empty((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for bucket, n, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != at and held:
                    yield paired(held)
                    held = []
                at = bucket
                held.append(unpack(n, packed))
        if held:
            yield paired(held)

    dealt = sets.select("doc_id", "size", "typical", "family", "prefix").mapInArrow(deal, "bucket int, n long, entries binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(join, "a long, b long").distinct()


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets link. Their counts in ranges of hashes give the least
    number of shingles that only one of them has; most other pairs end there."""
    common = int(least_common(len(a), len(b)))
    ranges = np.arange(1, 32, dtype=np.uint64) << np.uint64(59)
    apart = np.abs(np.diff(np.searchsorted(a, ranges), prepend=0, append=len(a)) - np.diff(np.searchsorted(b, ranges), prepend=0, append=len(b)))
    if apart.sum() > len(a) + len(b) - 2 * common:
        return False
    return len(np.intersect1d(a, b, assume_unique=True)) >= common


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose texts link."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    texts = docs.select("doc_id", "text").join(ends, "doc_id").select("a", "b", "doc_id", "text")

    def linked(sets: list[tuple[int, np.ndarray]]) -> bool:
        first = min(d for d, _ in sets)
        return any(similar(x, y) for d, x in sets if d == first for e, y in sets if e != first)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            found = []
            for piece in slices(batch, 3):
                a, b, doc = (piece.column(i).to_pylist() for i in range(3))
                for key, d, s in zip(zip(a, b), doc, shingle_sets(piece.column(3).to_pylist())):
                    if key != at:
                        if held and linked(held):
                            found.append(at)
                        at, held = key, []
                    held.append((d, s))
            yield rows(found)
        if held and linked(held):
            yield rows([at])

    def rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(2)], ["a", "b"])

    return texts.repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``n_shingles`` and ``component_id``, the smallest id that links lead to, per document."""
    ship_package(docs.sparkSession)
    described = stage(prefixes(docs), "prefixes")
    equal = Window.partitionBy("digest").orderBy("doc_id")
    some = described.filter("size > 0 and doc_id is not null")
    sets = some.withColumn("rank", F.row_number().over(equal)).filter("rank = 1").drop("rank")
    close = stage(candidates(sets.withColumn("family", F.col("doc_id")), with_typical), "pairs")
    links = stage(verified(close, docs), "links")
    families = connected_components(links, "a", "b").select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    known = sets.join(families, "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id"))
    rest = stage(candidates(known, across_families).join(close, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(verified(rest, docs))
    same = some.groupBy("digest").agg(F.min("doc_id").alias("first"))
    repeated = some.join(same, "digest").filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    parts = connected_components(links.unionByName(repeated), "a", "b")
    return (
        described.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all columns."""
    later = near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(stage(later, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def ngram_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near duplicates over the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
