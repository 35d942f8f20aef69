"""Exact money arithmetic.

Amounts land as doubles. Sums and means are taken over decimals and rounded
half-up, then turned back into doubles, so results do not depend on the
order in which partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Precision for landed money: 18 integer digits and 10 decimals, so a sum
# over billions of rows still fits in decimal(38, 10).
MONEY = DecimalType(28, 10)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact(col: Column | str) -> Column:
    """A double amount as an exact decimal."""
    return _c(col).cast(MONEY)


def money(col: Column | str, scale: int = 2) -> Column:
    """Round a decimal half-up and return a double."""
    return F.round(_c(col), scale).cast("double")


def half_up_ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``num / den`` rounded half-up as a double; NULL when ``den`` is 0 or NULL.

    The remainder decides the last digit, so the quotient is rounded once,
    whatever the size of the divisor. Both sides count up to six decimals.
    """
    exact = DecimalType(38, 6)
    n = _c(num).cast(exact)
    d = F.nullif(F.abs(_c(den).cast(exact)), F.lit(0).cast(exact))
    scaled = (F.abs(n) * F.lit(10**scale)).cast(exact)
    rest = (scaled % d).cast(exact)
    whole = ((scaled - rest) / d).cast(DecimalType(38, 0))
    units = whole + F.when(rest * 2 >= d, 1).otherwise(0)
    sign = F.when((n < 0) != (_c(den) < 0), -1).otherwise(1)
    return (units * sign).cast("double") / F.lit(float(10**scale))


def pct(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
    """``100 * part / whole`` rounded half-up; NULL when ``whole`` is 0."""
    return half_up_ratio(_c(part).cast(DecimalType(38, 10)) * 100, whole, scale)
