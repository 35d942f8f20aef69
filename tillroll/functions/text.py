"""Text cleaning expressions.

Landed text is padded with spaces, tabs or no-break spaces and arrives in
mixed case. Spark's ``trim`` only strips spaces, so stripping uses a regex
over the whitespace class plus U+00A0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as landed data pads it: ASCII white space plus the no-break space.
WS = r"[\s\u00A0]"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, including no-break spaces."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def lower_trim(col: Column | str) -> Column:
    """Stripped and lower-cased."""
    return F.lower(strip_ws(col))


def upper_trim(col: Column | str) -> Column:
    """Stripped and upper-cased."""
    return F.upper(strip_ws(col))


def title_words(col: Column | str) -> Column:
    """Each space-separated word capitalised, the rest lower case."""
    return F.initcap(col)


def words(col: Column | str) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.filter(F.split(col, rf"{WS}+"), lambda w: w != "")


def ascii_digits(col: Column | str) -> Column:
    """The ASCII digits of a text in order; empty for NULL input."""
    return F.regexp_replace(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")), "[^0-9]", "")


def is_valid_email(col: Column | str) -> Column:
    """Exactly one @ and at least one dot after it; nothing else is checked.
    NULL is not valid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"\A[^@]*@[^@]*\.[^@]*\z"), F.lit(False))
