"""Property: ordered_scan equals Spark's windows for any rows and layout."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordered import ordered_scan, tie_rank

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=120,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 9))
def test_ordered_scan_matches_windows(spark, rows, partitions):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v long").repartition(partitions)
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    got = tie_rank(ordered_scan(df, ["g"], order, sums={"s": F.col("v")}, maxes={"m": F.col("v")}), ["g"], ["v"])
    w = Window.partitionBy("g").orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "id",
        F.row_number().over(w).alias("p"),
        F.coalesce(F.sum("v").over(frame), F.lit(0)).alias("s2"),
        F.max("v").over(frame).alias("m2"),
        F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).alias("r"),
    )
    a = sorted((r["id"], r["_pos"], r["s"], r["m"], r["rank"]) for r in got.collect())
    b = sorted((r["id"], r["p"], r["s2"], r["m2"], r["r"]) for r in want.collect())
    assert a == b
