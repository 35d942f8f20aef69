"""Keep one row per key.

The survivor is the first row by ``order`` within its key, picked with
``row_number() = 1``. Spark plans that filter as a partial
``WindowGroupLimit`` before the shuffle: every map task forwards only its
best row per key, so even a flood of copies of one key reaches the final
task as one row per map task, never as the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], descending: bool) -> DataFrame:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # The remaining columns break any tie left by the ordering, so the
    # survivor is the same on every run. NULL sorts lowest either way.
    cols += [F.col(c) for c in df.columns if c not in keys and c not in [o for o in order if isinstance(o, str)]]
    sort = [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` values per key (NULL sorts lowest)."""
    return _pick(df, keys, order, descending=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` values per key (NULL sorts lowest)."""
    return _pick(df, keys, order, descending=False)


LANDING_ORDER = ("_ingested_at", "_batch_id", "_source_file")


def latest_landed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest landed version of each key: greatest ``_ingested_at``, then
    ``_batch_id``, then ``_source_file``."""
    return latest_per_key(df, keys, LANDING_ORDER)
