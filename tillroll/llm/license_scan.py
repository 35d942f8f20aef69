"""License notices in texts: exact phrases, and notices that a text block holds
nearly whole.

Notices are matched as sets of words. A block of text matches a notice when it
holds at least ``threshold`` of the notice's distinct words. All words of the
notices are ordered by how often the corpus uses them, rarest first. A block
that shares enough of a notice must share one of the notice's first few words
(prefix filter), must be large enough (length filter), and must have enough
words left after those shared (positional filter); only then the sets are
compared. Blocks overlap by half and are twice as long as the longest notice,
so every notice lies whole in one of them, however lines are wrapped.

Everything runs on Spark's own expressions. The driver only receives the counts
of the notices' words.

Defined cases: a NULL or empty text has no words and no license; texts of any
length are read whole; repeated rows give repeated results; an empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.runtime import stage

#: Words are runs of letters and digits; characters beyond ASCII belong to words.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a license wherever their words stand in a row.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Notices as license texts or their publishers word them, with their labels.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

THRESHOLD = 0.9


def license_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(LICENSE_WORD), 0)


def _stands_at(words: Column, i: Column, phrase: list[str]) -> Column:
    """Whether the words of a phrase stand in a row from word ``i`` on."""
    same = F.get(words, i) == phrase[0]
    for k, word in enumerate(phrase[1:], 1):
        same = same & F.coalesce(F.get(words, i + k) == word, F.lit(False))
    return same


def _phrase_places(words: Column, phrases: Sequence[tuple[str, str]]) -> Column:
    """Start and label of every place where a phrase stands."""
    found = []
    for text, label in phrases:
        phrase = text.split()
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _stands_at(words, i, phrase))
        places = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
        # The last word of a phrase is its rarest; texts without it are passed over.
        found.append(F.when(F.array_contains(words, phrase[-1]), places).otherwise(F.array().cast("array<struct<start:bigint,label:string>>")))
    return F.concat(*found)


def notice_sets(docs: DataFrame, notices: Sequence[tuple[str, str]], threshold: float) -> tuple[DataFrame, list[str], list[str], int]:
    """The notices as word sets in the corpus's order, that order, the words of
    their prefixes and the number of words of the longest notice."""
    spark = docs.sparkSession
    texts = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in notices])
    split = spark.range(1).select(F.posexplode(texts).alias("notice", "n")).select(
        "notice", "n.label", license_words(F.col("n.text")).alias("words")
    )
    longest, vocabulary = split.agg(
        F.max(F.size("words")), F.sort_array(F.array_distinct(F.flatten(F.collect_list("words"))))
    ).first()
    used = docs.select(F.explode(F.filter(license_words(F.col("text")), lambda w: w.isin(vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    sets = split.select("notice", "label", F.array_intersect(F.lit(order), F.col("words")).alias("words")).select(
        "*", F.size("words").alias("size"), F.ceil(F.size("words") * F.lit(threshold)).cast("int").alias("need")
    )
    prefix = F.slice("words", F.lit(1), F.col("size") - F.col("need") + 1)
    rare = sets.select(F.explode(prefix).alias("word")).distinct()
    return sets, order, sorted(r["word"] for r in rare.collect()), longest


def _blocks(words: Column, order: list[str], rare: list[str], step: int) -> Column:
    """The blocks of a text that hold a word of a notice's prefix: where each
    starts and which words of the notices it has, rarest first."""
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(rare), F.floor(i / step).cast("int"))), lambda b: b.isNotNull())
    # A word stands in the block that starts last before it and in the one before that.
    numbers = F.array_distinct(F.flatten(F.transform(F.array_distinct(places), lambda b: F.array(b, F.greatest(b - 1, F.lit(0))))))
    blocks = F.transform(numbers, lambda b: F.struct(
        (b * step).cast("long").alias("start"),
        F.array_intersect(F.lit(order), F.slice(words, b * step + 1, F.lit(2 * step))).alias("words"),
    ))
    return F.when(F.arrays_overlap(words, F.lit(rare)), blocks)


def matching_notices(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """``row``, ``start``, ``label`` and ``share`` for every block and notice
    whose share of common words reaches the threshold."""
    b = blocks.select("row", "start", "words", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    n = sets.select("notice", "label", F.col("words").alias("n_words"), F.col("size").alias("n_size"), "need",
                    F.posexplode("words").alias("n_at", "word"))
    within_prefix = (F.col("size") - F.col("at") >= F.col("need")) & (F.col("n_size") - F.col("n_at") >= F.col("need"))
    shared = b.join(n, "word").where(within_prefix)
    pairs = shared.groupBy("row", "start", "notice").agg(
        F.count("*").alias("so_far"), F.max("at").alias("at"), F.max("n_at").alias("n_at"),
        *[F.first(c).alias(c) for c in ("label", "words", "size", "n_words", "n_size", "need")],
    )
    left = F.least(F.col("size") - F.col("at"), F.col("n_size") - F.col("n_at")) - 1
    common = F.size(F.array_intersect("words", "n_words"))
    return pairs.where(F.col("so_far") + left >= F.col("need")).select(
        "row", "start", "label", (common / F.col("n_size")).alias("share"), (common >= F.col("need")).alias("enough")
    ).where("enough").drop("enough")


def license_scan(
    docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its number of words,
    the ``places`` of license phrases and the ``notices`` that a block of it
    holds, each with its label."""
    sets, order, rare, longest = notice_sets(docs, notices, threshold)
    words = F.col("words")
    rows = stage(
        docs.select("doc_id", license_words(F.col("text")).alias("words")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size(words).cast("long").alias("n_words"),
            _phrase_places(words, phrases).alias("places"), _blocks(words, order, rare, longest).alias("blocks"),
        ),
        "license-blocks",
    )
    blocks = rows.select("row", F.explode("blocks").alias("b")).select("row", "b.*")
    found = matching_notices(blocks, sets).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "label", "share"))).alias("notices")
    )
    none = F.array().cast("array<struct<start:bigint,label:string,share:double>>")
    return rows.join(found, "row", "left").select("doc_id", "n_words", "places", F.coalesce("notices", none).alias("notices"))


def license_labels(found: DataFrame) -> DataFrame:
    """Per document of ``license_scan``: places and labels of the phrases alone,
    all labels, and the greatest share of a notice (1 for a phrase, 0 for none)."""
    starts, base = F.col("places.start"), F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0))).alias("score"),
    )


def license_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses of the whole documents table."""
    return license_labels(license_scan(spark.read.parquet(f"{source_dir}/documents.parquet")))
