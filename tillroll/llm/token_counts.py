"""Exact token counts of a corpus for every context limit.

Documents are encoded once and counted by their encoded length. Two suffix
sums over that histogram (documents and tokens at or above a length) then
answer, for any context limit, how many documents fit, how many tokens
remain after truncation, and which share of the documents is shorter.

Defined cases: a NULL or empty text has length 0 and is counted; repeated
rows count each time; an empty table gives an empty histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import count_tokens
from tillroll.llm.runtime import stage


def length_histogram(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """One row per occurring length of ``lengths`` (``doc_id``, ``n_tokens``).

    ``n_docs`` have this length and ``first_doc_id`` is the smallest of them;
    ``docs_from`` and ``tokens_from`` count documents at least this long and
    their tokens; ``truncated_tokens`` is the corpus size when every document
    is cut to this length; ``quantile`` is the share of documents no longer
    than it. Suffix sums run inside blocks of lengths, then over the blocks.
    The counts are written once, as both sums need them and encoding is dear.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id"))
    counts = stage(counts, "token-lengths").withColumn("block", F.floor(F.col("n_tokens") / block))
    tokens = F.col("n_docs") * F.col("n_tokens")
    above = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(above), F.lit(0)).alias("docs_above"),
            F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
            F.sum("d").over(everything).alias("docs"),
            F.sum("t").over(everything).alias("tokens"),
        )
    )
    suffix = Window.partitionBy("block").orderBy(F.col("n_tokens").desc())
    return (
        counts.join(blocks, "block")
        .withColumn("docs_from", F.col("docs_above") + F.sum("n_docs").over(suffix))
        .withColumn("tokens_from", F.col("tokens_above") + F.sum(tokens).over(suffix))
        .select(
            "n_tokens", "n_docs", "first_doc_id", "docs_from", "tokens_from",
            (F.col("tokens") - F.col("tokens_from") + F.col("docs_from") * F.col("n_tokens")).alias("truncated_tokens"),
            ((F.col("docs") - F.col("docs_from") + F.col("n_docs")) / F.col("docs")).alias("quantile"),
        )
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """The corpus's tokens when documents are cut to any ``limit``, also one
    that no document has: the next longer length answers it."""
    longer = F.col("n_tokens") >= limit
    return histogram.agg(
        F.coalesce(F.sum(F.when(~longer, F.col("n_docs") * F.col("n_tokens"))), F.lit(0)).alias("short"),
        F.coalesce(F.max(F.when(longer, F.col("docs_from"))), F.lit(0)).alias("cut"),
    ).select((F.col("short") + F.col("cut") * limit).alias("tokens"))


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The length histogram of the whole documents table."""
    return length_histogram(count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet")))
