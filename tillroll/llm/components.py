"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.runtime import stage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for
    every node with a link to another one.

    Each round hangs the neighbours of a node on the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest chain. A
    round is made of minima and joins on single nodes, so Spark combines or
    splits what belongs to a node with many links. Links with a NULL end are
    ignored.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    stars = stage(links.filter(F.col(a) != F.col(b)).select(high.alias("high"), low.alias("low")).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_000_007)).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = state
        both = stars.select(F.col("high").alias("at"), F.col("low").alias("to")).unionByName(
            stars.select(F.col("low").alias("at"), F.col("high").alias("to"))
        )
        least = both.groupBy("at").agg(F.least("at", F.min("to")).alias("least"))
        up = both.filter("to > at").join(least, "at").select(F.col("to").alias("high"), F.col("least").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = stage(down.unionByName(least.select("high", F.col("least").alias("low"))).distinct(), "links")
