"""From raw documents to token ids: the stages of a training corpus.

Every stage takes ``(spark, docs, source_dir)``. What it returns is written
as Parquet and read again as the next stage's documents, so a lost executor
or a stopped run never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.byte_bpe import encode_documents
from tillroll.llm.exact_dedup import drop_copies
from tillroll.llm.line_quality import good_documents
from tillroll.llm.ngram_join import drop_near_duplicates
from tillroll.llm.runtime import stage
from tillroll.llm.source_mixing import mixed_documents


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose lines read as junk."""
    return good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of equal texts, keep one document."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of near duplicates, keep one document."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return encode_documents(docs)


STAGES = [
    ("line quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("source mixing", balance_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
