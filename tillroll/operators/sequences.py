"""Sequence questions answered without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ordered import null_safe_join, ordered_scan, pin


def _nearest_greater(group: list[str], value: str):
    """Per-partition pass over rows sorted from last to first.

    A stack holds the rows that can still be the next greater one of a row to
    come, so each row is answered as it is read. Rows of the partition's first
    group may continue a group of the partition before and stay open (NULL)
    if nothing here answers them. At the end, the stack of the last group
    follows as extra rows, with the group's number of rows in ``_rows``: it is
    all that the next partition needs to know.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, stack, seen, first, end = None, [], 0, True, None
        for batch in batches:
            if not len(batch):
                continue
            steps, places = [], []
            keys = zip(*(batch.column(c).to_pylist() for c in group))
            for k, v in zip(keys, batch.column(value).to_pylist()):
                if k != key:
                    key, stack, seen, first = k, [], 0, key is None
                while stack and stack[-1][0] <= v:
                    stack.pop()
                steps.append(seen - stack[-1][1] if stack else None if first else 0)
                places.append(seen)
                stack.append((v, seen))
                seen += 1
            end = batch.slice(len(batch) - 1)
            added = [pa.array(steps, pa.int64()), pa.array(places, pa.int64()), pa.nulls(len(batch), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "_steps", "_place", "_rows"])
        if end is not None:
            n = len(stack)
            same = end.take(pa.array([0] * n))
            columns = dict(zip(same.schema.names, same.columns))
            columns[value] = pa.array([v for v, _ in stack], columns[value].type)
            columns |= {"_steps": pa.nulls(n, pa.int64()), "_place": pa.array([at for _, at in stack], pa.int64())}
            columns["_rows"] = pa.array([seen] * n, pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def steps_to_next_greater(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str = "steps") -> DataFrame:
    """How many rows later (ascending ``order``, a total order) a strictly
    greater ``value`` comes in the group; 0 if none does. ``value`` must not
    be NULL.

    One sort deals all rows into ranges, so a large group spreads over many
    partitions, and one pass answers what each partition can. A row left open
    goes to the nearest later part of its group with a larger maximum (one
    summary row per partition tells which) and finds its answer there by a
    running maximum over values and open rows together; no pairs are formed.
    """
    g = list(group)
    ordered = df.orderBy(*[F.col(c).desc_nulls_last() for c in [*g, *order]]).withColumn("_pid", F.spark_partition_id())
    added = [T.StructField(c, T.LongType()) for c in ("_steps", "_place", "_rows")]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in ordered.schema] + added)
    passed = pin(ordered.mapInArrow(_nearest_greater(g, value), schema))
    rows, stacks = passed.where(F.col("_rows").isNull()), passed.where(F.col("_rows").isNotNull())

    # One entry per partition: where its part of the last group starts and ends, and its maximum.
    ends = stacks.groupBy("_pid", *g).agg(F.max("_rows").alias("_n"), F.max(value).alias("_top"))
    until = F.sum("_n").over(Window.partitionBy(*g).orderBy("_pid"))
    parts = ends.withColumn("_until", until).groupBy(*g).agg(
        F.collect_list(F.struct("_pid", (F.col("_until") - F.col("_n")).alias("start"), "_until", "_top")).alias("_parts")
    )
    before = F.filter("_parts", lambda p: p["_pid"] < F.col("_pid"))
    waiting = null_safe_join(rows.where(F.col("_steps").isNull()), F.broadcast(parts), g, "left").withColumns({
        "_to": F.array_max(F.filter(before, lambda p: p["_top"] > F.col(value)))["_pid"],
        "_at": F.col("_place") + F.coalesce(F.array_max(F.transform(before, lambda p: p["_until"])), F.lit(0)),
    }).drop("_parts")
    offers = null_safe_join(stacks, F.broadcast(parts), g).select(
        F.col(value),
        F.col("_pid").alias("_to"),
        (F.col("_place") + F.filter("_parts", lambda p: p["_pid"] == F.col("_pid"))[0]["start"]).alias("_at"),
        F.lit(True).alias("_offer"),
    )
    asked = waiting.where(F.col("_to").isNotNull()).withColumn("_offer", F.lit(False))
    # Of equal values the open rows come first, as only greater ones answer them.
    found = ordered_scan(
        asked.unionByName(offers, allowMissingColumns=True), ["_to"], [F.col(value).desc(), F.col("_offer"), F.col("_at")],
        maxes={"_found": F.when(F.col("_offer"), F.col("_at"))},
    ).where(~F.col("_offer"))

    def answered(part: DataFrame, steps) -> DataFrame:
        return part.select(*df.columns, steps.cast("int").alias(out))

    return (
        answered(rows.where(F.col("_steps").isNotNull()), F.col("_steps"))
        .unionByName(answered(waiting.where(F.col("_to").isNull()), F.lit(0)))
        .unionByName(answered(found, F.col("_at") - F.col("_found")))
    )
