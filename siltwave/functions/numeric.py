"""Numeric expressions: missing values and the publisher's rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN and NULL both mean 'no value'; keep only NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_even(c, digits: int = 1) -> Column:
    """Round like Python's round(v, digits) on doubles.

    The result is the double nearest to the decimal closest to the exact binary
    value of v, true ties going to the even digit.  Spark's round and bround
    work on the shortest decimal text of v instead (0.15 would give 0.2), while
    format_number with a fixed pattern rounds the exact value half-even.
    Null and NaN give null; infinities pass through.
    """
    c = _col(c)
    pattern = "0." + "0" * digits if digits > 0 else "0"
    text = F.call_function("format_number", c, F.lit(pattern))
    return (F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double"))
            .when(F.abs(c) == F.lit(float("inf")), c)
            .otherwise(text.try_cast("double")))
