"""Groups of things that belong together through any chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordered import pin


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``member`` and ``first``, the smallest member of its group, for all that
    links join to something smaller.

    Each pass points every member's larger neighbours at the smallest one
    around it, and then its smaller neighbours too, so distances shrink by
    about half and a chain of a million links takes some twenty passes. All
    steps are minima and joins on one member; none gathers a group. Links with
    a NULL end are ignored.
    """
    pairs = links.select(F.greatest(a, b).alias("member"), F.least(a, b).alias("first"))
    pairs = pin(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    while True:
        ways = pairs.unionByName(pairs.select(F.col("first").alias("member"), F.col("member").alias("first")))
        around = ways.groupBy("member").agg(F.min("first").alias("_least"))
        larger = ways.where("first > member").join(around, "member").select(
            F.col("first").alias("member"), F.least("member", "_least").alias("first")
        ).distinct()
        least = larger.groupBy("member").agg(F.min("first").alias("_least"))
        others = larger.join(least, "member").where("first > _least").select(F.col("first").alias("member"), F.col("_least").alias("first"))
        after = pin(others.unionByName(least.withColumnRenamed("_least", "first")).distinct())
        if after.count() == pairs.count() and pairs.subtract(after).isEmpty():
            return after
        pairs = after
