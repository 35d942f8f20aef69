"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_date(col: Column | str) -> Column:
    """A date when the text is a valid ``yyyy-MM-dd`` calendar date, else NULL."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def iso_instant(col: Column | str) -> Column:
    """ISO 8601 text with an offset or ``Z`` (``2023-02-28T17:00:00Z``) as an instant."""
    return F.coalesce(
        F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
        F.try_to_timestamp(_c(col), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(_c(d)).cast("long") * 86400)


def month_start(d: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(_c(d), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _c(d)).cast("date")


def year_month(d: Column | str) -> Column:
    """A date's month as ``yyyy-MM`` text."""
    return F.date_format(_c(d), "yyyy-MM")


def _forward_months(start: Column, end: Column) -> Column:
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return F.when(F.dayofmonth(end) < F.dayofmonth(start), months - 1).otherwise(months)


def whole_months_between(start: Column | str, end: Column | str) -> Column:
    """Whole months from ``start`` to ``end``: a month counts only once its
    day of month is reached (2023-01-31 to 2023-02-28 is 0). Negative when
    ``end`` comes first; NULL when either is NULL."""
    s, e = _c(start), _c(end)
    return F.when(e >= s, _forward_months(s, e)).when(e < s, -_forward_months(e, s)).cast("int")
