"""Column expressions shared by the reports, rules and loaders.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from opinara.schemas import NULL_TOKENS

# Unicode white space at either end of a text (spaces, tabs, no-break spaces, line breaks).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes U+0020)."""
    return F.regexp_replace(col_(c), _EDGE_WHITESPACE, "")


def is_null_like(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the value is NULL or, trimmed and in any case, a null spelling."""
    c = col_(c)
    return c.isNull() | F.lower(strip_ws(c)).isin(list(tokens))


def null_if_null_like(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The trimmed value, or NULL when it is a null spelling."""
    trimmed = strip_ws(c)
    return F.when(~F.lower(trimmed).isin(list(tokens)), trimmed)


def is_blank_spaces(c: str | Column) -> Column:
    """True for NULL or text made only of U+0020 spaces (the empty string included)."""
    c = col_(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def is_true(c: str | Column) -> Column:
    """``IS TRUE``: NULL counts as false."""
    return F.coalesce(col_(c), F.lit(False))


def exact_mean(c: str | Column, scale: int) -> Column:
    """Mean of the non-NULL values, rounded half away from zero to ``scale`` places.

    ``avg`` on decimals rounds its quotient to the input scale plus four first, which
    can flip the last digit; dividing the exact sum by the count does not.
    Returns NULL when there is no value.
    """
    c = col_(c)
    total = F.sum(c)
    n = F.count(c).cast("decimal(20,0)")
    quotient = F.try_divide(total, F.when(n > 0, n))
    return F.round(quotient, scale).cast(f"decimal(10,{scale})")


def mean_from_parts(total: str | Column, n: str | Column, scale: int) -> Column:
    """Rounded exact mean from a stored sum and count (for merged partial aggregates).

    Sums of sums have the widest decimal type, whose quotients keep few places; narrower
    types leave room for twenty, so the value is rounded only once.
    """
    n = col_(n).cast("decimal(15,0)")
    return F.round(F.try_divide(col_(total).cast("decimal(22,4)"), F.when(n > 0, n)), scale).cast(f"decimal(10,{scale})")


def percent(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """100 x part / whole, exact decimal, rounded half away from zero; NULL when whole is 0."""
    p = col_(part).cast("decimal(20,0)")
    w = col_(whole).cast("decimal(20,0)")
    return F.round(F.try_divide(p * F.lit(100), F.when(w > 0, w)), scale).cast(f"decimal(10,{scale})")


def ratio(part: str | Column, whole: str | Column) -> Column:
    """part / whole as a double, NULL when whole is 0."""
    w = col_(whole).cast("double")
    return F.when(w > 0, col_(part).cast("double") / w)


def wall_clock(moment) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime, independent of the Python and
    session time zones (the value is passed as text)."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
