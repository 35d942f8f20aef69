"""Removing every passage that already occurred earlier in the corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts
earlier, in a document with a smaller id or further up in the same one. All
strings are judged on the texts as they came.

1. Every such string holds one anchor: of its ``K``-byte stretches the one
   with the smallest hash. Equal strings have equal anchors in equal places,
   so only neighbourhoods of equal anchors can repeat each other.
2. Anchors meet by their hash, without any text. Where whole neighbourhoods
   are equal, all but the first go at once: first inside each task, so that a
   passage in very many documents sends few places to the others, then overall.
3. The text of what differs is fetched, and a suffix array for each anchor
   orders its neighbourhoods. Equal strings stand side by side in it, and all
   but the earliest of them go.
4. An anchor with more than ``MANY`` different neighbourhoods is dealt into
   parts with a suffix array each. The earliest places that the parts find for
   a string then meet by its digest, and all but the first of them go too.

Defined cases: a NULL or empty text has nothing to remove; rows that repeat
an id are the same document and get the same result; a NULL id is the
smallest; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.runtime import ship_package, stage
from tillroll.llm.suffix_array import suffix_array

LENGTH = 100
#: Bytes in an anchor, a power of two.
K = 32
#: Bytes of text whose anchors a task joins at once, about.
TOGETHER = 32_000_000
#: Neighbourhoods that one suffix array orders at most.
MANY = 4000

_ENTRY = [("anchor", "<u8"), ("whole", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("size", "<u4")]
_FACTOR = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def neighbourhoods(text: bytes) -> np.ndarray:
    """Per anchor: its hash, and the stretch of text that all strings with this
    anchor cover, as start, size and hash."""
    strings = len(text) - LENGTH + 1
    if strings < 1:
        return np.empty(0, _ENTRY)
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    runs, factor, size = {1: data}, _FACTOR, 1
    while size < K:  # the hash of 2n bytes from two of n
        h = runs[size]
        runs[2 * size] = h[:-size] * np.uint64(factor) + h[size:]
        factor, size = factor * factor % 2**64, 2 * size
    anchors = _mix(runs[K])
    window = LENGTH - K + 1
    key = (anchors >> np.uint64(32) << np.uint64(32)) | (np.uint64(2**32 - 1) - np.arange(len(anchors), dtype=np.uint64))
    size = 1
    while 2 * size <= window:
        key, size = np.minimum(key[:-size], key[size:]), 2 * size
    key = np.minimum(key[: strings], key[window - size : window - size + strings])
    begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    end = np.append(begin[1:], strings) - 1 + LENGTH
    out = np.empty(len(begin), _ENTRY)
    out["anchor"] = anchors[2**32 - 1 - (key[begin] & np.uint64(2**32 - 1)).astype(np.int64)]
    out["start"], out["size"] = begin, end - begin
    # Its first, middle and last 2K bytes overlap, so together their hashes stand for all of it.
    double = runs[K][:-K] * np.uint64(factor) + runs[K][K:]
    whole = (end - begin).astype(np.uint64)
    for part in (begin, (begin + end) // 2 - K, end - 2 * K):
        whole = _mix(whole * np.uint64(_FACTOR) + double[part])
    out["whole"] = whole
    return out


def without_copies(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of every different neighbourhood, and all later places."""
    order = np.argsort(entries["whole"])
    same = np.diff(entries["whole"][order]) == 0
    several = np.zeros(len(entries), bool)
    several[order[1:][same]] = several[order[:-1][same]] = True
    e = entries[several]
    e = e[np.lexsort((e["start"], e["doc"], e["whole"], e["anchor"]))]
    new = np.ones(len(e), bool)
    new[1:] = (e["whole"][1:] != e["whole"][:-1]) | (e["anchor"][1:] != e["anchor"][:-1])
    first = e[np.maximum.accumulate(np.where(new, np.arange(len(e)), 0))]
    # A repeated row is the same document, not an earlier place.
    later = e[(e["doc"] != first["doc"]) | (e["start"] != first["start"])]
    later["anchor"] = later["whole"] = 0  # no longer needed, and smaller that way
    return np.concatenate([entries[~several], e[new]]), later


def compared(docs: DataFrame) -> DataFrame:
    """Neighbourhoods that repeat, from ``start`` to ``end`` in ``doc``. Those
    without ``anchor`` go whole; those with one differ from others of that anchor.
    ``part`` counts from 1 where an anchor has several parts, and is 0 elsewhere."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // TOGETHER) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = neighbourhoods(text.as_py().encode())
                found["doc"] = doc
                held.append(found)
                count += len(found)
                if count > 500_000:
                    yield packed(np.concatenate(held))
                    held, count = [], 0
        if count:
            yield packed(np.concatenate(held))

    def packed(entries: np.ndarray) -> pa.RecordBatch:
        """Entries by bucket. What a task already knows to go is dealt by
        document into buckets below 0, where nothing is compared."""
        entries, gone = without_copies(entries)
        bucket = ((entries["anchor"] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
        bucket = np.concatenate([bucket, -1 - gone["doc"] % buckets])
        entries = np.concatenate([entries, gone])
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(-buckets, buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        data = []
        for i in full:
            part = entries[order[cuts[i] : cuts[i + 1]]]
            data.append(pa.compress(b"".join(part[n].tobytes() for n, _ in _ENTRY), "zstd", asbytes=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(full - buckets, pa.int32()), pa.array(np.diff(cuts)[full], pa.int64()), pa.array(data, pa.binary())],
            ["bucket", "n", "entries"],
        )

    def unpack(n: int, data: bytes) -> np.ndarray:
        entries, at = np.empty(n, _ENTRY), 0
        data = pa.decompress(data, n * entries.dtype.itemsize, "zstd", asbytes=True)
        for name, kind in _ENTRY:
            entries[name] = np.frombuffer(data, kind, n, at)
            at += n * np.dtype(kind).itemsize
        return entries

    def repeats(held: list[np.ndarray]) -> pa.RecordBatch:
        e = np.concatenate(held)
        _, group, count = np.unique(e["anchor"], return_inverse=True, return_counts=True)
        e = e[count[group] > 1]
        e = e[np.lexsort((e["start"], e["doc"], e["whole"], e["anchor"]))]
        new_anchor, new = np.ones(len(e), bool), np.ones(len(e), bool)
        new_anchor[1:] = e["anchor"][1:] != e["anchor"][:-1]
        new[1:] = new_anchor[1:] | (e["whole"][1:] != e["whole"][:-1])
        first = e[np.maximum.accumulate(np.where(new, np.arange(len(e)), 0))]
        # A repeated row is the same document, not an earlier place.
        gone = (e["doc"] != first["doc"]) | (e["start"] != first["start"])
        group, nth = np.cumsum(new_anchor) - 1, np.cumsum(new)
        different = np.bincount(group, new)[group].astype(np.int64) if len(e) else nth
        open_ = new & (different > 1)
        parts = -(-different // MANY)
        part = np.where(parts > 1, 1 + (nth - nth[new_anchor][group]) % np.maximum(parts, 1), 0)
        return spans(e[gone | open_], open_[gone | open_], part[gone | open_])

    def spans(e: np.ndarray, open_: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(e["doc"]), pa.array(e["start"].astype(np.int64)), pa.array((e["start"] + e["size"]).astype(np.int64)),
             pa.array(e["anchor"].view(np.int64), mask=~open_), pa.array(part.astype(np.int32))],
            ["doc", "start", "end", "anchor", "part"],
        )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for bucket, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket < 0:
                    yield spans(unpack(n, data), np.zeros(n, bool), np.zeros(n, np.int32))
                    continue
                if bucket != at and held:
                    yield repeats(held)
                    held = []
                at = bucket
                held.append(unpack(n, data))
        if held:
            yield repeats(held)

    dealt = docs.mapInArrow(deal, "bucket int, n long, entries binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        join, "doc long, start long, end long, anchor long, part int"
    )


def later_strings(places: list[tuple[int, int]], texts: list[bytes], part: int = 0) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Of different texts with their places (document, start): the stretches
    covered by strings of ``LENGTH`` bytes that another place has earlier. If
    the texts are only a ``part``, also each string's earliest place, with its digest."""
    joined = b"".join(t + b"\0" for t in texts)
    symbols: list[int] = []
    owner, start = [], []
    for i, t in enumerate(texts):
        start.append(len(symbols))
        owner += [i] * (len(t) - LENGTH + 1) + [-1] * LENGTH
        symbols += [b + 2 for b in t]
        symbols.append(1)
    symbols.append(0)
    later = bytearray(len(symbols))
    string, first, at = None, (), -1
    for s in suffix_array(symbols):
        if s < len(owner) and (i := owner[s]) >= 0:
            place = (places[i][0], places[i][1] + s - start[i])
            if joined[s : s + LENGTH] != string:
                if part and string:
                    yield *first, first[1] + LENGTH, _digest(string)
                string, first, at = joined[s : s + LENGTH], place, s
            elif place > first:
                later[s] = 1
            elif place < first:
                later[at] = 1
                first, at = place, s
    if part and string:
        yield *first, first[1] + LENGTH, _digest(string)
    for (doc, begin), t, s in zip(places, texts, start):
        flags = np.frombuffer(later, np.uint8)[s : s + len(t)]
        edges = np.flatnonzero(np.diff(flags, prepend=0, append=0))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            yield doc, begin + a, begin + b - 1 + LENGTH, None


def _digest(string: bytes) -> bytes:
    return hashlib.blake2b(string, digest_size=16).digest()


def sorted_out(open_: DataFrame, docs: DataFrame) -> DataFrame:
    """What goes of the neighbourhoods that differ."""
    wanted = open_.groupBy("doc").agg(F.collect_list(F.struct("anchor", "part", "start", "end")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = []
                for doc, text, cuts in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns)):
                    text = text.encode()
                    rows += [(c["anchor"], c["part"], doc, c["start"], text[c["start"] : c["end"]]) for c in cuts]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["anchor", "part", "doc", "start", "text"],
                )

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, places, texts = (None, 0), [], []
        for batch in batches:
            found = []
            for anchor, part, doc, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (anchor, part) != at:
                    found += later_strings(places, texts, at[1])
                    at, places, texts = (anchor, part), [], []
                places.append((doc, start))
                texts.append(text)
            yield rows(found)
        yield rows(list(later_strings(places, texts, at[1])))

    def rows(found: list[tuple[int, int, int, bytes | None]]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)], ["doc", "start", "end", "string"])

    texts = docs.join(wanted, "doc").select("doc", "text", "cuts").mapInArrow(
        cut, "anchor long, part int, doc long, start long, text binary"
    )
    dealt = texts.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    found = stage(dealt.mapInArrow(order, "doc long, start long, end long, string binary"), "strings")
    # Equal places are one place, in rows that repeat an id.
    earlier = F.rank().over(Window.partitionBy("string").orderBy("doc", "start"))
    across = found.filter("string is not null").withColumn("rank", earlier).filter("rank > 1")
    return found.filter("string is null").unionByName(across.drop("rank")).drop("string")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Overlapping stretches ``start`` to ``end`` of ``doc`` that together are what goes."""
    repeats = stage(compared(docs), "repeats")
    whole = repeats.filter("anchor is null").select("doc", "start", "end")
    return whole.unionByName(sorted_out(repeats.filter("anchor is not null"), docs))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``kept`` bytes, the text's length ``n_bytes``, and the
    number of removed bytes and of maximal removed runs."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts.select("doc", "text")).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = []
                for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns)):
                    text, kept, at, removed, runs = text.encode(), [], 0, 0, 0
                    end = -1
                    for a, b in sorted((s["start"], s["end"]) for s in spans or ()):
                        if a > end:
                            kept.append(text[at:a])
                            runs += 1
                            end = a
                        removed += max(0, b - end)
                        at = end = max(end, b)
                    kept.append(text[at:])
                    rows.append((doc_id, b"".join(kept), len(text), removed, runs))
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return texts.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each text of the whole documents table, by length and SHA-256."""
    left = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
