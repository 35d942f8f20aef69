"""Column expressions shared by the jobs: text cleaning, dates and money."""

from tillroll.functions.dates import (
    iso_date,
    iso_instant,
    month_start,
    utc_date,
    week_start,
    whole_months_between,
    year_month,
)
from tillroll.functions.money import exact, half_up_ratio, money, pct
from tillroll.functions.text import (
    ascii_digits,
    is_valid_email,
    lower_trim,
    strip_ws,
    title_words,
    upper_trim,
    words,
)

__all__ = [
    "ascii_digits",
    "exact",
    "half_up_ratio",
    "is_valid_email",
    "iso_date",
    "iso_instant",
    "lower_trim",
    "money",
    "month_start",
    "pct",
    "strip_ws",
    "title_words",
    "upper_trim",
    "utc_date",
    "week_start",
    "whole_months_between",
    "words",
    "year_month",
]
