"""Counter typing and engagement arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A counter is a plain decimal number once outer spaces are trimmed:
# "12345", " 95358 ", "13092.0". Thousands separators, "n/a" and "NaN" are not.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_FIRST = list("0123456789+-.")
_LAST = list("0123456789.")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(s: Column | str) -> Column:
    """Text counter to double; null when malformed or not finite."""
    trimmed = F.trim(_col(s))
    value = trimmed.try_cast("double")
    # The cast also reads NaN, Infinity, "1d" and hex floats; the first and
    # last characters and the finiteness test rule those out, which leaves
    # exactly the DECIMAL_NUMBER shape without a regex per value.
    shaped = (
        F.substring(trimmed, 1, 1).isin(_FIRST)
        & F.substring(trimmed, -1, 1).isin(_LAST)
        & ~F.lower(trimmed).contains("x")
    )
    return F.when(shaped & (F.abs(value) < F.lit(float("inf"))), value)


def engagement_ratio(likes: Column | str, comments: Column | str, views: Column | str) -> Column:
    """(likes + comments) / views; null when an input is null or views is 0."""
    return F.try_divide(_col(likes) + _col(comments), _col(views))


def round_to_int(x: Column | str) -> Column:
    """Round half away from zero to a long; null when out of range."""
    return F.round(_col(x)).try_cast("long")
