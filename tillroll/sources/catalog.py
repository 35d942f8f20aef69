"""Tables that queries reach by name, such as ``silver.orders``.

A named table is an external Parquet table of the session's catalogue. Data is
first written whole to a folder of its own; one catalogue statement then shows
it to readers. So nobody reads a stopped write, and nothing is ever deleted.
Loads are named by the caller: running one again adds nothing.

- ``replace_table`` shows a new result in place of the old one.
- ``append_load`` adds rows as one partition per load.
- ``replace_parts`` replaces only those parts (months, say) that it is given,
  one after another; the files of other parts stay as they are.

A session whose catalogue does not outlive it finds appended and partly
replaced tables again from their folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.store import complete_versions, output_root, subfolders, write_version

#: The partition column of appended tables: which load brought a row.
LOAD = "_load"


def table_dir(spark: SparkSession, name: str) -> str:
    """The folder that holds a named table's data."""
    return f"{output_root(spark)}/{name.replace('.', '/')}"


def _create(spark: SparkSession, name: str, schema: T.StructType, location: str, by: str | None = None) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
    parts = f"PARTITIONED BY ({by})" if by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {parts} LOCATION '{location}'")


def replace_table(df: DataFrame, name: str, load_id: str | None = None) -> DataFrame:
    """Make ``df`` the content of a named table; return it as stored."""
    spark = df.sparkSession
    path = write_version(df, table_dir(spark, name), load_id or uuid.uuid4().hex)
    stored = spark.read.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table's files stay
        _create(spark, name, stored.schema, path)
    return stored


def _show_parts(spark: SparkSession, name: str, by: str, folders: dict[str, str]) -> None:
    """Let the parts of a table, given by their value, be read from these folders."""
    known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    fresh = [f"PARTITION ({by} = '{value}') LOCATION '{path}'" for value, path in folders.items() if f"{by}={value}" not in known]
    if fresh:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(fresh)}")
    for value, path in folders.items():
        if f"{by}={value}" in known:
            spark.sql(f"ALTER TABLE {name} PARTITION ({by} = '{value}') SET LOCATION '{path}'")


def _parts(spark: SparkSession, by: str, path: str) -> dict[str, str]:
    """The folder of each part that a load holds."""
    return {folder.rsplit("=", 1)[1]: folder for folder in subfolders(spark, path, f"{by}=")}


def open_table(spark: SparkSession, name: str, schema: T.StructType, by: str = LOAD) -> DataFrame:
    """A table that is appended to or replaced in parts; created when new, and
    put together from its folders when the catalogue has lost it."""
    if not spark.catalog.tableExists(name):
        root = table_dir(spark, name)
        column = [T.StructField(by, T.StringType())]
        _create(spark, name, T.StructType([f for f in schema if f.name != by] + column), root, by)
        latest: dict[str, str] = {}
        for _, load_id, path in complete_versions(spark, root):
            latest |= {load_id: path} if by == LOAD else _parts(spark, by, path)
        _show_parts(spark, name, by, latest)
    return spark.table(name)


def append_load(rows: DataFrame, name: str, load_id: str) -> DataFrame:
    """Append ``rows`` to a named table as one load and return the load as
    stored. A load that is there already stays as it is; one without rows
    adds no partition."""
    spark = rows.sparkSession
    open_table(spark, name, rows.schema)
    path = write_version(rows, table_dir(spark, name), load_id)
    load = spark.read.parquet(path)
    if not load.isEmpty():
        _show_parts(spark, name, LOAD, {load_id: path})
    return load


def replace_parts(rows: DataFrame, name: str, by: str, load_id: str) -> DataFrame:
    """Replace the parts of a named table that occur in ``rows`` and return the
    table. A load that later ones have followed changes nothing when run again."""
    spark = rows.sparkSession
    root = table_dir(spark, name)
    open_table(spark, name, rows.schema, by)
    done = [load for _, load, _ in complete_versions(spark, root)]
    if load_id not in done[:-1]:
        path = write_version(rows.hint("rebalance", by), root, load_id, partition_by=[by])
        _show_parts(spark, name, by, _parts(spark, by, path))
    return spark.table(name)


def stored(name: str) -> Callable[[Callable], Callable]:
    """Let a job replace a named table: each run's result becomes the table's
    content and is returned as read back."""

    def wrap(job: Callable) -> Callable:
        @wraps(job)
        def run(spark: SparkSession, source_dir: str) -> DataFrame:
            return replace_table(job(spark, source_dir), name)

        return run

    return wrap


def appended(name: str) -> Callable[[Callable], Callable]:
    """Let a job append to a named table: each run adds its result as one load
    and returns that load as read back."""

    def wrap(job: Callable) -> Callable:
        @wraps(job)
        def run(spark: SparkSession, source_dir: str) -> DataFrame:
            return append_load(job(spark, source_dir), name, uuid.uuid4().hex)

        return run

    return wrap
