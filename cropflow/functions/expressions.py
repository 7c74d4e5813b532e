"""Scalar column expressions of the cleaning and feature steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(name: str) -> Column:
    """Column by exact name, quoted so that dots and spaces are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def round2(c: Column, digits: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of a double.

    Spark's ``round`` goes through ``BigDecimal(Double.toString(x))``, so
    300.046 gives 300.05 and 1.025 gives 1.03; NaN stays NaN.
    """
    return F.round(c, digits)


def nan_to_null(c: Column) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    return F.when(~F.isnan(c), c)


def is_present(c: Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def parse_flag(c: Column) -> Column:
    """Boolean-like value as 1, 0 or NULL.

    Text is trimmed and compared ignoring case: t, true, y, yes, 1 give 1 and
    f, false, n, no, 0 give 0; anything else gives NULL. Booleans map
    directly and non-zero numbers count as true.
    """
    return c.try_cast("boolean").cast("int")


def text_flag_true_false(c: Column) -> Column:
    """Strict ``true``/``false`` text (any case, padded) as boolean, else NULL."""
    word = F.lower(F.trim(c))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))


def as_double(c: Column) -> Column:
    """The value as a double; text that is not a number (such as ``NA``) becomes NULL."""
    return c.try_cast("double")


def guarded_ratio(numerator: Column, divisor: Column, digits: int = 2) -> Column:
    """``round(numerator / divisor)`` as a double; NULL for a zero divisor or NULL input."""
    return round2(F.try_divide(as_double(numerator), as_double(divisor)), digits)


def row_average(cols: list[Column], digits: int = 2) -> Column:
    """Rounded mean of several columns in double arithmetic; NULL if any input is."""
    total = as_double(cols[0])
    for c in cols[1:]:
        total = total + as_double(c)
    return round2(total / F.lit(float(len(cols))), digits)


def interaction(a: Column, b: Column, per: Column, digits: int = 2) -> Column:
    """``round((a * b) / per)``; NULL when any input is NULL or ``per`` is 0."""
    return round2(F.try_divide(as_double(a) * as_double(b), as_double(per)), digits)
