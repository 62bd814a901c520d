"""Text and number expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Read decimal-comma text (``"1,459"``) as an exact decimal.

    Every comma becomes a dot, surrounding spaces are ignored, an exponent is
    allowed, and the value is rounded half away from zero to ``scale`` places.
    Empty, unreadable, NaN and out-of-range text gives NULL instead of an error,
    so one bad price never fails a load.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.translate(col, ",", ".").try_cast(T.DecimalType(precision, scale))


def strip_spaces(text: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    col = F.col(text) if isinstance(text, str) else text
    return F.btrim(col, F.lit(" "))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of decimals as a wide decimal, exact enough to compare group means.

    ``total`` is a decimal sum and ``count`` a row count; dividing them as
    decimals keeps 21 fractional digits, so two groups with the same exact mean
    compare equal (ranking ties) and different means never collapse.
    """
    return total / count.cast(T.DecimalType(20, 0))


def mean_as_double(total: Column, count: Column, scale: int = 3) -> Column:
    """The mean of decimals with ``scale`` places as a correctly rounded double.

    The sum is scaled to an exact integer (exact as a double below 2^53) and
    divided once, so the result is the exact mean rounded once, the same in
    any engine that divides the same two numbers.
    """
    unit = 10**scale
    return (total * F.lit(unit)).cast("double") / (count * F.lit(unit)).cast("double")
