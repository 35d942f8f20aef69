"""Property: the latest-per-key survivor is the greatest row by the landing
order and then every other column, NULL lowest, whatever the layout."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators.dedup import earliest_per_key, latest_per_key

small_text = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 2), small_text, st.one_of(st.none(), st.integers(-2, 2))),
    min_size=1,
    max_size=60,
)


def _rank(row):
    # NULL sorts lowest: (False, None) < (True, value).
    return tuple((v is not None, v) for v in row[1:])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 7))
def test_latest_and_earliest_per_key_match_python(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, landed int, tag string, v int").repartition(partitions)
    latest = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["landed"]).collect())
    earliest = sorted(tuple(r) for r in earliest_per_key(df, ["k"], ["landed"]).collect())
    keys = sorted({r[0] for r in rows})
    assert latest == [max((r for r in rows if r[0] == k), key=_rank) for k in keys]
    assert earliest == [min((r for r in rows if r[0] == k), key=_rank) for k in keys]
