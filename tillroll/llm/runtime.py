"""What the corpus jobs share: code on the workers, staged tables, offsets."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ordered import checkpoint_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Workers keep imported modules between tasks, so what a module caches
    (a vocabulary, compiled transitions) is built once per worker.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="tillroll-code-"), f"tillroll-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read
    it back. Later steps read it as often as they need; the loss of an
    executor does not lose it."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_start(rows: DataFrame, group: Sequence[str], key: str, size: str, start: str, buckets: int = 1024) -> DataFrame:
    """Lay the rows of each group end to end and add where each one starts.

    A running sum over a whole group would put a hot group into one task. The
    rows are dealt by a hash of ``key`` into buckets instead: one running sum
    inside each bucket, one over the bucket totals of a group.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    totals = rows.groupBy(*group, "_bucket").agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"),
    )
    inside = Window.partitionBy(*group, "_bucket").orderBy(key, size).rowsBetween(Window.unboundedPreceding, -1)
    on = F.col("_bucket") == F.col("_b")
    for i, g in enumerate(group):
        on = on & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    local = rows.withColumn(start, F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return (
        local.join(bases, on)
        .withColumn(start, F.col(start) + F.col("_base"))
        .drop("_bucket", "_b", "_base", *[f"_g{i}" for i in range(len(group))])
    )
