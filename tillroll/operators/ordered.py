"""Positions, running totals and ranks over ordered rows, without hot groups.

A window partitioned by a key sends every row of that key to one task. When
one customer, or the NULL order id, holds a large share of all rows, that
task holds them all. ``ordered_scan`` works instead on one range-partitioned
sort of the whole input:

1. ``orderBy(group, order)`` range-partitions on the full composite key, so a
   hot group is spread over as many partitions as its size needs.
2. In the same stage, each sorted partition computes local positions and
   running values in Arrow batches (``mapInPandas``), carrying state from
   batch to batch.
3. The result is pinned with ``checkpoint()`` (into the session's
   ``spark.checkpoint.dir``), so partition ids and local values stay fixed
   through task retries and lost executors.
4. Only the last group of a partition can continue into the next one, so a
   summary of one row per partition gives every carry. That table is
   bounded by the partition count and is broadcast back.

The input shuffles once; there is no per-group buffer and no driver loop.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LONG_MIN = -(2**63)


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that pinned DataFrames are written to.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh temporary folder; a cluster session without it
    is an error, because a machine-local folder does not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL matches NULL; the keys appear once."""
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _local_scan(group_cols: list[str], sums: list[str], maxes: list[str]):
    """Per-partition pass: positions and running values within each group."""

    def same_as_previous(pdf: pd.DataFrame, first_key) -> np.ndarray:
        """True where a row's group equals the group of the row before it."""
        same = np.ones(len(pdf), dtype=bool)
        for i, c in enumerate(group_cols):
            col = pdf[c]
            prev = col.shift(1)
            eq = (col == prev) | (col.isna() & prev.isna())
            eq = eq.to_numpy(dtype=bool, na_value=False)
            if first_key is None:
                eq[0] = False
            else:
                v = col.iloc[0]
                k = first_key[i]
                eq[0] = bool((pd.isna(v) and pd.isna(k)) or (not pd.isna(v) and not pd.isna(k) and v == k))
            same &= eq
        if not group_cols:
            same[0] = first_key is not None
        return same

    def run(batches):
        last_key = None
        last_vals: dict[str, int] = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_lpos=pd.Series(dtype="int64"), **{f"_l_{s}": pd.Series(dtype="int64") for s in sums + maxes})
                continue
            same = same_as_previous(pdf, last_key)
            segment = np.cumsum(~same)
            grouped = pd.Series(segment)
            out = pdf.copy()
            pos = grouped.groupby(segment).cumcount().to_numpy(dtype="int64") + 1
            carried = segment == segment[0] if same[0] else np.zeros(len(pdf), dtype=bool)
            if same[0]:
                pos = pos + np.where(carried, last_vals["_lpos"], 0)
            out["_lpos"] = pos
            for s in sums:
                v = pd.Series(pdf[s].to_numpy(dtype="int64")).groupby(segment).cumsum().to_numpy(dtype="int64")
                if same[0]:
                    v = v + np.where(carried, last_vals[s], 0)
                out[f"_l_{s}"] = v
            for m in maxes:
                v = pd.Series(pdf[m].to_numpy(dtype="int64")).groupby(segment).cummax().to_numpy(dtype="int64")
                if same[0]:
                    v = np.where(carried, np.maximum(v, last_vals[m]), v)
                out[f"_l_{m}"] = v
            tail = out.iloc[-1]
            last_key = tuple(tail[c] for c in group_cols)
            last_vals = {"_lpos": int(tail["_lpos"]), **{s: int(tail[f"_l_{s}"]) for s in sums}, **{m: int(tail[f"_l_{m}"]) for m in maxes}}
            yield out

    return run


def ordered_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    pos_col: str = "_pos",
) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``,
    and running sums / maxima over the rows up to and including it.

    ``order`` must be a total order inside each group (end it with a unique
    key). ``sums`` and ``maxes`` map output names to integral expressions;
    NULL inputs are skipped, and a running maximum over NULLs only is NULL.
    Pass a narrow ``df``: every column travels through the sort.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    gcols = [f"_g{i}" for i in range(len(group))]
    base = df.withColumns(
        {
            **{gc: F.col(g) for gc, g in zip(gcols, group)},
            **{f"_in_{s}": F.coalesce(c.cast("long"), F.lit(0)) for s, c in sums.items()},
            **{f"_in_{m}": F.coalesce(c.cast("long"), F.lit(_LONG_MIN)) for m, c in maxes.items()},
        }
    )
    ordered = base.orderBy(*[F.col(gc).asc_nulls_first() for gc in gcols], *order)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_rid": F.monotonically_increasing_id()})

    sum_in = [f"_in_{s}" for s in sums]
    max_in = [f"_in_{m}" for m in maxes]
    out_schema = T.StructType(
        tagged.schema.fields
        + [T.StructField("_lpos", T.LongType(), False)]
        + [T.StructField(f"_l_{c}", T.LongType(), False) for c in sum_in + max_in]
    )
    # The local pass runs in the sort's own stage, once; its output is pinned.
    local = pin(tagged.mapInPandas(_local_scan(gcols, sum_in, max_in), out_schema))

    # One row per partition: the group of its last row and that row's values.
    last = local.groupBy("_pid").agg(
        F.max_by(F.struct(*gcols, "_lpos", *[f"_l_{c}" for c in sum_in + max_in]), F.col("_rid")).alias("_t")
    ).select("_pid", *[F.col(f"_t.{c}").alias(c) for c in gcols + ["_lpos"] + [f"_l_{c}" for c in sum_in + max_in]])
    chain = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.orderBy("_pid")
    carry = last.select(
        F.lead("_pid").over(nxt).alias("_next_pid"),
        *gcols,
        F.sum("_lpos").over(chain).alias("_c_pos"),
        *[F.sum(f"_l_{c}").over(chain).alias(f"_c_{c}") for c in sum_in],
        *[F.max(f"_l_{c}").over(chain).alias(f"_c_{c}") for c in max_in],
    ).where(F.col("_next_pid").isNotNull())

    # At most one row per partition, so the broadcast is bounded by the
    # partition count, not by the data.
    joined = local.join(F.broadcast(carry.withColumnsRenamed({gc: f"_cg_{gc}" for gc in gcols})),
                        (local["_pid"] == F.col("_next_pid")) & _all_eq(gcols), "left")
    result = joined.withColumns(
        {
            pos_col: F.col("_lpos") + F.coalesce(F.col("_c_pos"), F.lit(0)),
            **{s: F.col(f"_l__in_{s}") + F.coalesce(F.col("_c__in_" + s), F.lit(0)) for s in sums},
            **{
                m: F.nullif(F.greatest(F.col(f"_l__in_{m}"), F.coalesce(F.col("_c__in_" + m), F.lit(_LONG_MIN))), F.lit(_LONG_MIN))
                for m in maxes
            },
        }
    )
    drop = gcols + [f"_cg_{gc}" for gc in gcols] + sum_in + max_in + ["_pid", "_rid", "_lpos", "_next_pid", "_c_pos"]
    drop += [f"_l_{c}" for c in sum_in + max_in] + [f"_c_{c}" for c in sum_in + max_in]
    return result.drop(*drop)


def _all_eq(gcols: list[str]) -> Column:
    cond = F.lit(True)
    for gc in gcols:
        cond = cond & F.col(gc).eqNullSafe(F.col(f"_cg_{gc}"))
    return cond


def with_group_size(df: DataFrame, group: Sequence[str], pos_col: str = "_pos", size_col: str = "_n") -> DataFrame:
    """Attach the number of rows of each group, read off the largest position."""
    sizes = df.groupBy(*group).agg(F.max(pos_col).alias(size_col))
    if not group:
        return df.crossJoin(F.broadcast(sizes))
    return null_safe_join(df, sizes, list(group), "inner")


def tile(pos: Column, n: Column, k: int) -> Column:
    """``ntile(k)`` from a 1-based position among ``n`` rows: ``k`` consecutive
    groups whose sizes differ by at most one, larger groups first."""
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return (
        F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((pos - big - 1) / q) + 1)
        .cast("int")
    )


def tie_rank(df: DataFrame, group: Sequence[str], values: Sequence[str], pos_col: str = "_pos", rank_col: str = "rank") -> DataFrame:
    """SQL ``rank``: the first position among the rows that share a value.

    The ranks are a partial aggregate per (group, value) joined back; AQE
    splits a hot (group, value) on the join.
    """
    keys = list(group) + list(values)
    firsts = df.groupBy(*keys).agg(F.min(pos_col).alias(rank_col))
    return null_safe_join(df, firsts, keys, "inner")
