"""Mixing the sources of a corpus to target weights.

The documents of a source are laid end to end and packed into blocks of a
fixed number of words. The mix then takes blocks:

1. A source's target says how many block slots it fills. Each slot draws the
   output shard it goes to, which gives every shard multinomial counts of
   the sources while each source's total stays exact.
2. A pseudorandom permutation of the source's block numbers, another one for
   each pass over the source, says which block fills a slot. A source is
   thus used up evenly before any of its blocks repeats.
3. Slots and blocks join by source and block number.

Targets share the size of the whole corpus by weight. A source stops at
``MOST`` times its own size, and the others share the excess by weight.

Defined cases: a NULL or blank text has size 0 and is never taken; NULL is a
source of its own, the last one; rows that repeat an id are summed into one;
an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.runtime import WORD, stage, with_start

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No source, and so no block, is taken more often than this.
MOST = 3
BLOCK = 64
#: Multipliers of the permutations; those that divide a source's number of blocks are passed over.
PRIMES = (999_883, 999_907, 999_917, 999_931, 999_953, 999_959, 999_961, 999_979, 999_983)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: size, target and number of blocks and slots."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    most = F.col("source_size") * MOST
    sources = sources.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
    # Sources in the order in which they reach their limit. If all before one
    # have reached it, the rest is shared at `level` words per unit of weight;
    # the highest such level is the one at which the shares add up.
    first_full = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (first_full.rowsBetween(Window.unboundedPreceding, -1), first_full.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(after)
    blocks = F.ceil(F.col("source_size") / BLOCK)
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .withColumn("blocks", blocks)
        .withColumn("slots", F.least(blocks * MOST, F.round(F.try_divide(F.col("target") * blocks, F.col("source_size"))).cast("long")))
        .select("source", "source_size", "target", "blocks", "slots")
    )


def pack(sizes: DataFrame) -> DataFrame:
    """The part of each document in each block of its source: ``source``,
    ``block``, ``doc_id``, ``words``, and whether the block begins with it."""
    laid = with_start(sizes.filter("size > 0"), ["source"], "doc_id", "size", "start")
    end = F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK)
    pieces = laid.select("source", "doc_id", "start", end.alias("end"), F.explode(F.sequence(first, last)).alias("block"))
    begin = F.col("block") * BLOCK
    return pieces.select(
        "source", "block", "doc_id",
        (F.least("end", begin + BLOCK) - F.greatest("start", begin)).alias("words"),
        (F.col("start") <= begin).alias("begins"),
    )


def draw(pieces: DataFrame, targets: DataFrame, shards: int = 256, seed: int = 1) -> DataFrame:
    """The slots of the mix: output ``shard``, ``source`` and the ``block`` that fills it."""
    passes = F.explode(F.sequence(F.lit(0), F.lit(MOST - 1))).alias("turn")
    numbers = pieces.filter("begins").select(F.col("source").alias("_source"), F.col("block").alias("i"), passes)
    slot = F.col("turn") * F.col("blocks") + F.col("i")
    slots = numbers.join(targets, F.col("source").eqNullSafe(F.col("_source"))).filter(slot < F.col("slots"))
    drawn = F.xxhash64(F.lit(seed), "source", slot)
    by_turn = F.xxhash64(F.lit(seed), "source", "turn")
    usable = F.filter(F.array(*[F.lit(p) for p in PRIMES]), lambda p: F.col("blocks") % p != 0)
    multiplier = F.get(usable, F.pmod(by_turn, F.size(usable)).cast("int"))
    shift = F.pmod(F.shiftrightunsigned(by_turn, 8), F.col("blocks"))
    return slots.select(
        F.pmod(drawn, F.lit(shards)).alias("shard"), "source",
        F.pmod(F.col("i") * multiplier + shift, F.col("blocks")).alias("block"),
    )


def mix(docs: DataFrame) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``,
    and how many of its words the mix takes, repeats included (``taken``)."""
    return mix_and_shards(docs)[0]


def mix_and_shards(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix by document, as ``mix`` returns it, and the table it comes from:
    how many ``times`` each output ``shard`` takes a ``block`` of a ``source``."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stage(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    targets = source_targets(sizes)
    pieces = pack(sizes)
    shards = stage(draw(pieces, targets).groupBy("shard", "source", "block").agg(F.count("*").alias("times")), "shards")
    times = shards.groupBy("source", "block").agg(F.sum("times").alias("times"))
    times = times.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "times")
    same_block = (F.col("block") == F.col("_block")) & F.col("source").eqNullSafe(F.col("_source"))
    taken = (
        pieces.join(times, same_block)
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("source").alias("_from"))
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    )
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    by_document = (
        sizes.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_from")), "left")
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )
    return by_document, shards


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The documents as often as the mix takes them: a document of which it
    takes 2.3 times the words appears twice, or three times with a chance of 0.3."""
    share = mix(docs).filter("taken > 0").select(
        F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), (F.col("taken") / F.col("size")).alias("_share")
    )
    chance = F.pmod(F.xxhash64(F.lit(seed), "_doc_id", "_source"), F.lit(1_000_000)) / 1_000_000
    copies = share.select("_doc_id", "_source", F.floor(F.col("_share") + chance).cast("int").alias("_copies"))
    copies = copies.filter("_copies > 0")
    same = docs["doc_id"].eqNullSafe(copies["_doc_id"]) & docs["source"].eqNullSafe(copies["_source"])
    own = [docs[c] for c in docs.columns]
    return docs.join(copies, same).select(*own, F.explode(F.sequence(F.lit(1), copies["_copies"]))).select(*own)


def source_mixing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of the whole documents table."""
    return mix(spark.read.parquet(f"{source_dir}/documents.parquet"))
