"""Exact deduplication that no flood of copies can overload.

Copies are combined in three steps, and each compares whole texts, not only
digests: every map task combines its own copies, groups of a digest and a
salt combine what the tasks leave, and one last step combines the at most
``salts`` winners of a text. A text that a third of all rows repeat is
thereby spread over ``salts`` tasks and reaches the last step as ``salts``
rows.

Defined cases: a NULL text counts as empty; of equal texts the row with the
largest id stays (NULL ids are smallest); of rows that repeat both id and
text exactly one stays; an empty table gives an empty result; further
columns are ignored by ``copy_groups`` and kept by ``drop_copies``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.runtime import stage

SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the id that stays
    for its text (``keep_id``), the number of equal texts (``group_size``),
    whether this row stays (``kept``) and the text's SHA-256."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", digest(F.col("text")).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    )
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("winner"), F.count("*").alias("n"))
    # Dealt by digest, the texts of a digest meet once for all that follows.
    texts = salted.repartition("digest").groupBy("digest", "text").agg(
        F.max("winner").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_list("salt").alias("salts")
    )
    same_digest = Window.partitionBy("digest")
    collides = F.count("*").over(same_digest) > 1
    texts = stage(
        texts.select(
            "digest", "keep_id", "group_size", "salts", F.sha2("text", 256).alias("text_sha256"),
            collides.alias("collides"), F.when(collides, F.col("text")).alias("only_text"),
        ),
        "texts",
    )
    per_salt = texts.withColumn("salt", F.explode("salts")).drop("salts")
    # A digest that whole-text comparison found to hold one text identifies it;
    # where two texts share a digest, the texts themselves decide.
    members = rows.join(per_salt.filter(~F.col("collides")).drop("only_text"), ["digest", "salt"]).drop("text")
    # Texts with colliding digests are a handful at most for a cryptographic digest.
    colliding = texts.filter("collides").select(
        F.col("digest").alias("_digest"), "only_text", "keep_id", "group_size", "text_sha256", "collides"
    )
    clashes = rows.join(
        F.broadcast(colliding), (F.col("digest") == F.col("_digest")) & (F.col("text") == F.col("only_text"))
    ).drop("_digest", "only_text", "text")
    repeated = F.row_number().over(Window.partitionBy("digest", "salt", "doc_id", "text_sha256").orderBy("keep_id"))
    return members.unionByName(clashes).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (repeated == 1)).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = docs.columns
    row = docs.select(
        F.struct(*[docs[c] for c in columns]).alias("row"), text.alias("text"), docs["doc_id"].alias("id"),
        F.sha2(text, 256).alias("digest"), F.pmod(F.xxhash64(docs["doc_id"]), F.lit(salts)).alias("salt"),
    )
    newest = F.col("id").desc_nulls_last()
    for keys in (["digest", "salt"], ["digest"]):
        rank = F.row_number().over(Window.partitionBy(*keys, "text").orderBy(newest))
        row = row.withColumn("rank", rank).filter("rank = 1").drop("rank")
    return row.select("row.*")


def exact_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return copy_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))


#: The same result as a query over the documents table.
COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
