"""Bronze landing: raw exports and feeds into bronze tables with lineage.

Each reader uses a declared schema, so no job scans its input twice to infer
types, and adds ``_source_file`` (from the file metadata), ``_ingested_at``
and ``_batch_id`` (run arguments). Appends are keyed on the batch id: a rerun
with the same batch id leaves the table as it was.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import strip_ws
from tillroll.sources.catalog import append_load, appended
from tillroll.sources.tables import Sources

S = T.StringType()
CSV_SCHEMAS = {
    "customers": T.StructType(
        [T.StructField(c, S) for c in ("customer_id", "first_name", "last_name", "email", "phone", "city", "state",
                                      "country", "signup_date", "is_active")]
    ),
    "orders": T.StructType(
        [T.StructField(c, S) for c in ("order_id", "customer_id", "order_date", "status", "payment_method")]
        + [T.StructField("total_amount", T.DoubleType()), T.StructField("shipping_city", S)]
    ),
    "order_items": T.StructType(
        [T.StructField(c, S) for c in ("item_id", "order_id", "product_id")]
        + [T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DoubleType()),
           T.StructField("discount_pct", T.DoubleType())]
    ),
    "products": T.StructType(
        [T.StructField(c, S) for c in ("product_id", "product_name", "category", "brand")]
        + [T.StructField("unit_price", T.DoubleType()), T.StructField("is_available", S), T.StructField("sku", S)]
    ),
}

INVENTORY_SCHEMA = T.StructType(
    [T.StructField("product_id", S), T.StructField("warehouse_id", S), T.StructField("stock_qty", T.IntegerType()),
     T.StructField("reorder_level", T.IntegerType()), T.StructField("last_updated", S)]
)

STORE_FIELDS = ("store_id", "store_name", "city", "state", "lat", "lon", "opened_date")
STORE_SCHEMA = T.StructType([T.StructField(c, S) for c in STORE_FIELDS])


def landed_path() -> Column:
    """The path of a row's file from its ``landing`` folder on, such as
    ``landing/orders/2024-01-01.csv``; the whole path where there is no such folder.

    This runs for every row, so it searches plain text, and decodes only paths
    that hold encoded characters."""
    whole = F.col("_metadata.file_path")
    path = F.when(whole.contains("/landing/"), F.concat(F.lit("landing/"), F.substring_index(whole, "/landing/", -1))).otherwise(whole)
    return F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def add_lineage(df: DataFrame, batch_id: str, ingested_at: datetime, source_file: Column | None = None) -> DataFrame:
    """Add ``_source_file``, ``_ingested_at`` and ``_batch_id``; change nothing else."""
    src = source_file if source_file is not None else landed_path()
    return df.withColumns(
        {"_source_file": src, "_ingested_at": F.lit(ingested_at).cast("timestamp"), "_batch_id": F.lit(batch_id)}
    )


def read_csv_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Header CSV files of one export with the table's declared schema; empty
    fields become NULL."""
    return spark.read.csv(path, header=True, schema=CSV_SCHEMAS[table], mode="PERMISSIVE", enforceSchema=True)


def land_csv_sources(
    spark: SparkSession, paths: dict[str, str], batch_id: str, ingested_at: datetime, layer: str = "bronze"
) -> DataFrame:
    """Append each CSV export to its bronze table (``bronze.orders``, ...) as load
    ``batch_id`` and report the rows landed per table. A batch that had landed
    before is not written again."""
    counts = []
    for table, path in paths.items():
        raw = read_csv_export(spark, path, table).select(*CSV_SCHEMAS[table].fieldNames(), "_metadata")
        landed = append_load(add_lineage(raw, batch_id, ingested_at).drop("_metadata"), f"{layer}.{table}", batch_id)
        # Counted from the stored files' footers.
        counts.append((table, landed.count()))
    return spark.createDataFrame(counts, "table_name string, rows_landed bigint")


def _holds(value: Column) -> Column:
    """Which types a field's text fits."""
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    whole = value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull()
    day = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    return F.struct(
        whole.alias("integer"), (value.rlike(number) | value.rlike(r"(?i)^[+-]?(nan|inf|infinity)$")).alias("double"),
        F.lower(value).isin("true", "false").alias("boolean"), day.alias("date"),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column of an all-text table: the narrowest type that every
    field fits, and the numbers of rows, empty fields and distinct values.

    Fields are counted per column and text first, so each distinct text is
    tested once, wherever and however often it occurs.
    """
    names = table.columns
    fields = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(c, F.lit("")).alias("value")) for c in names])))
    texts = fields.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    texts = texts.withColumn("fits", F.when(F.col("value").isNotNull(), _holds(F.col("value"))))
    kinds = ("integer", "double", "boolean", "date")
    all_fit = F.coalesce(*[F.when(F.every(F.col(f"fits.{kind}")), kind) for kind in kinds], F.lit("string"))
    seen = texts.groupBy("column_name").agg(
        all_fit.alias("inferred_type"), F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"), F.count("value").alias("distinct_count"),
    )
    # A table without rows still has columns.
    every = table.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in names])).alias("column_name"))
    return every.join(seen, "column_name", "left").select(
        "column_name", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")],
    )


def profile_csv(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Profile header CSV files that come without a schema, for each table's folder."""
    parts = [
        profile_columns(spark.read.csv(path, header=True)).select(F.lit(table).alias("table_name"), "*") for table, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that each hold one JSON array: one row per element. Keys missing
    from an element give NULL. A single array is one document, so each file
    is read by one task; large feeds should land as JSON Lines instead."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="PERMISSIVE")


def land_inventory_json(
    spark: SparkSession, path: str, batch_id: str, ingested_at: datetime, table: str | None = None
) -> DataFrame:
    """Land JSON-array inventory files as bronze rows (one per element) with
    lineage; with ``table``, append them to it as load ``batch_id``."""
    raw = read_json_array(spark, path, INVENTORY_SCHEMA).select(*INVENTORY_SCHEMA.fieldNames(), "_metadata")
    rows = add_lineage(raw, batch_id, ingested_at, F.col("_metadata.file_name")).drop("_metadata")
    return rows if table is None else append_load(rows, table, batch_id)


def read_xml_records(spark: SparkSession, path: str, row_tag: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per repeated element, every child tag as text exactly as written."""
    schema = T.StructType([T.StructField(c, S) for c in fields])
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .option("inferSchema", "false")
        .schema(schema)
        .load(path)
    )


def land_store_xml(
    spark: SparkSession, path: str, batch_id: str, ingested_at: datetime, table: str | None = None
) -> DataFrame:
    """Land XML store files as all-text bronze rows with lineage; with
    ``table``, append them to it as load ``batch_id``."""
    raw = read_xml_records(spark, path, "store", STORE_FIELDS).select(*STORE_FIELDS, "_metadata")
    rows = add_lineage(raw, batch_id, ingested_at, F.col("_metadata.file_name")).drop("_metadata")
    return rows if table is None else append_load(rows, table, batch_id)


def read_lines(spark: SparkSession, path: str, numbered: bool = False, drop_blank: bool = True) -> DataFrame:
    """Text lines with their file; with ``numbered``, also the 1-based
    ``line_num`` within the file, assigned before blank lines are dropped.

    Line numbers come from ``ordered_scan`` grouped by file and ordered by
    (split start, row position within the split): a large file is numbered
    across many tasks, never read whole by one.
    """
    from tillroll.operators.ordered import ordered_scan

    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    if numbered:
        lines = ordered_scan(lines, ["_source_file"], [F.col("_block"), F.col("_row")], pos_col="line_num")
    if drop_blank:
        lines = lines.where(strip_ws(F.col("line")) != "")
    cols = ["_source_file"] + (["line_num"] if numbered else []) + ["line"]
    return lines.select(*cols)


def read_matching(spark: SparkSession, folder: str, glob: str, recursive: bool = True) -> DataFrame:
    """Text lines of the files under ``folder`` whose names match ``glob``
    (such as ``*.log``), with the file each line came from."""
    return (
        spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", str(recursive).lower())
        .text(folder)
        .select(F.col("_metadata.file_name").alias("_source_file"), F.col("value").alias("line"))
    )


def land_weather_envelope(responses: DataFrame) -> DataFrame:
    """One row per record of each weather envelope's ``data`` list, with the
    envelope's source and fetch time promoted to lineage columns."""
    return responses.select(
        "response_id",
        F.col("source").alias("_api_source"),
        F.col("fetched_at").alias("_api_fetched_at"),
        "_source_file",
        F.inline("data"),
    ).select(
        "response_id", "city", "state", "date", "temp_c", "humidity_pct", "condition", "_api_source",
        "_api_fetched_at", "_source_file",
    )


@appended("bronze.weather")
def land_weather_envelope_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return land_weather_envelope(Sources(spark, source_dir).weather_responses)


# Reference SQL (DuckDB dialect) over the landed ``weather_responses``.
LAND_WEATHER_ENVELOPE_SQL = """
SELECT response_id, d.city, d.state, d.date, d.temp_c, d.humidity_pct, d.condition, source AS _api_source,
       fetched_at AS _api_fetched_at, _source_file
FROM (SELECT *, unnest(data) AS d FROM weather_responses)
"""

REFERENCE_SQL = {"land_weather_envelope": LAND_WEATHER_ENVELOPE_SQL}
