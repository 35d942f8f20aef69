"""Where jobs write: versioned layer tables and fresh output folders.

Writes never delete. A table is a folder of versions; each run writes a new
``version=<id>`` folder and readers take the latest one. Writing a version
that already exists is a no-op, so a rerun with the same batch id adds
nothing. Output folders for exports are new for every run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

#: Marks the folder of a version that is written again after a stopped attempt.
_RETRY = "+retry-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the filesystem that holds it."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.tillroll.output.dir`` if
    set, else a ``tillroll`` folder in the session's warehouse."""
    configured = spark.conf.get("spark.tillroll.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillroll"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, str]]:
    """Completion time, version and folder of every complete version, oldest first."""
    if not path_exists(spark, table_dir):
        return []
    fs, p = _fs(spark, table_dir)
    found = []
    for status in fs.listStatus(p):
        name, done = status.getPath().getName(), status.getPath().suffix("/_SUCCESS")
        if name.startswith("version=") and fs.exists(done):
            version = name[len("version="):].split(_RETRY)[0]
            found.append((fs.getFileStatus(done).getModificationTime(), version, f"{table_dir.rstrip('/')}/{name}"))
    return sorted(found)


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The folders directly under ``path`` whose names start with ``prefix``."""
    fs, p = _fs(spark, path)
    names = sorted(status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory())
    return [f"{path}/{name}" for name in names if name.startswith(prefix)]


def version_path(spark: SparkSession, table_dir: str, version: str) -> str | None:
    """The folder of a complete version, or None."""
    return next((path for _, v, path in complete_versions(spark, table_dir) if v == version), None)


def write_version(df: DataFrame, table_dir: str, version: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as version ``version`` of a table, unless that version is
    complete already; return the version's folder.

    What a stopped write left behind is neither read nor removed: the next
    attempt writes to a folder of its own.
    """
    spark = df.sparkSession
    if done := version_path(spark, table_dir, version):
        return done
    path = f"{table_dir.rstrip('/')}/version={version}"
    if path_exists(spark, path):
        path += f"{_RETRY}{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """The complete versions of a table, in the order of their names."""
    return sorted({v for _, v, _ in complete_versions(spark, table_dir)})


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame | None:
    """The version of a table that was completed last, or None if it has none."""
    done = complete_versions(spark, table_dir)
    return spark.read.format(fmt).load(done[-1][2]) if done else None
