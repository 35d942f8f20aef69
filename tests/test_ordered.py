import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordered import ordered_scan, tie_rank, tile, with_group_size


def _rows(n=2000, seed=7):
    rnd = random.Random(seed)
    # A third of the rows share one group, and some groups and values are NULL.
    return [(i, rnd.choice(["hot"] * 6 + ["a", "b", "c", None]), rnd.choice([None, 1, 2, 3, 5, 8])) for i in range(n)]


def test_ordered_scan_equals_windows_with_a_hot_group(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v long")
    got = ordered_scan(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], sums={"s": F.col("v")}, maxes={"m": F.col("v")})
    got = tie_rank(got, ["g"], ["v"])
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id")
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "id", F.row_number().over(w).alias("p"), F.sum("v").over(frame).alias("s2"), F.max("v").over(frame).alias("m2"),
        F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).alias("r"),
    )
    j = got.join(want, "id")
    assert j.count() == df.count()
    bad = j.where(
        ~(F.col("_pos").eqNullSafe(F.col("p")) & F.coalesce("s", F.lit(0)).eqNullSafe(F.coalesce("s2", F.lit(0)))
          & F.col("m").eqNullSafe(F.col("m2")) & F.col("rank").eqNullSafe(F.col("r")))
    )
    assert bad.count() == 0


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(500, 3), "id long, g string, v long")
    a = ordered_scan(df.repartition(1), ["g"], [F.col("id")]).select("id", "_pos")
    b = ordered_scan(df.repartition(13), ["g"], [F.col("id")]).select("id", "_pos")
    assert sorted(a.collect()) == sorted(b.collect())


def test_tile_sizes_differ_by_at_most_one_larger_first(spark):
    for n in (1, 3, 10, 11, 19):
        df = spark.range(n).withColumnRenamed("id", "k")
        s = with_group_size(ordered_scan(df, [], [F.col("k")]), [])
        tiles = [r[0] for r in s.orderBy("k").select(tile(F.col("_pos"), F.col("_n"), 4)).collect()]
        want = [r[1] for r in df.select("k", F.ntile(4).over(Window.orderBy("k"))).orderBy("k").collect()]
        assert tiles == want
