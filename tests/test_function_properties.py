"""Properties of the money and date helpers against Python's own rules."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import half_up_ratio, whole_months_between


def _months(a: date, b: date) -> int:
    if b >= a:
        m = (b.year - a.year) * 12 + b.month - a.month
        return m - 1 if b.day < a.day else m
    return -_months(b, a)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**9)), min_size=1, max_size=50))
def test_half_up_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame([(c, n) for c, n in pairs], "cents long, n long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("cents").cast("decimal(20,0)") / 100, F.col("n"))).collect()]
    want = [float((Decimal(c) / 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for c, n in pairs]
    assert got == want


def test_ratio_just_below_a_half_rounds_down(spark):
    row = spark.range(1).select(half_up_ratio(F.lit(4950315).cast("decimal(20,2)"), F.lit(33001)))
    assert row.first()[0] == 150.0


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.dates(date(2000, 1, 1), date(2030, 12, 31)), st.dates(date(2000, 1, 1), date(2030, 12, 31))),
                min_size=1, max_size=50))
def test_whole_months_between_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(whole_months_between(F.col("a"), F.col("b"))).collect()]
    assert got == [_months(a, b) for a, b in pairs]
