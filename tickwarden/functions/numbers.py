"""Price arithmetic that safely handles zeros, NaN and infinities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_replace,
    when,
)

# Plain decimal notation. Spark's cast would also accept formats such as "1d" or "0x1p3".
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+$"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return when(is_finite(col_name), col(col_name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the given range, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def log_ratio(price: Column, prev_price: Column) -> Column:
    """Compute ``ln(price / prev_price)`` for positive prices, even if the ratio overflows or underflows a double."""
    ratio = price / prev_price
    return when((ratio > 0) & is_finite(ratio), log(ratio)).otherwise(
        log(price) - log(prev_price)
    )


def relative_deviation(previous: Column, current: Column) -> Column:
    """Compute ``abs(previous - current) / previous``, never returning NaN.

    The result is infinite if only ``previous`` is zero and null if both are. A change from a negative ``previous``
    gives a negative result.
    """
    ratio = nanvl(F.abs(previous - current) / previous, lit(None).cast("double"))
    return when(previous != 0, ratio).when(
        (previous == 0) & (current != 0), lit(math.inf)
    )


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a decimal number."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_epoch(text: Column) -> Column:
    """Parse ``text`` as an epoch time truncated to an integer; null if it is negative or overflows a bigint."""
    # Truncate to 18 decimal places first: the cast would round a longer fraction, possibly up to the next second.
    truncated = floor(
        regexp_replace(text, r"(\.\d{18})\d++", "$1").try_cast("decimal(38, 18)")
    ).try_cast("bigint")
    return when(text.rlike(r"^\d++$"), text.try_cast("bigint")).when(
        parse_number(text).between(0, 1e19), truncated
    )
