"""Rounding and validation helpers for double columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, try_divide, when

from flagfall.functions.columns import ColumnOrName, as_column

# Below this limit, the floating-point error from multiplying by 100 is too small to change the rounding direction.
_FAST_ROUND_MAX_HUNDREDTHS = 1e11
_ROUNDING_TIE_THRESHOLD = 0.499


def two_decimals(value: ColumnOrName) -> Column:
    """Round to two decimal places. Equivalent to ``round(value, 2)``, but much faster on large tables.

    Spark rounds a double via its decimal string, which is only necessary for values near a tie, such as 1.005.
    """
    hundredths = as_column(value) * 100
    rounded = rint(hundredths)
    use_fast_path = (F.abs(hundredths - rounded) < _ROUNDING_TIE_THRESHOLD) & (
        F.abs(hundredths) < _FAST_ROUND_MAX_HUNDREDTHS
    )
    # Convert to an integer first so that small negative values yield 0.0 instead of -0.0.
    return when(use_fast_path, floor(rounded) / 100).otherwise(F.round(value, 2))


def cents(amount: ColumnOrName) -> Column:
    """Convert a finite amount to integer cents, rounding half away from zero."""
    return rint(two_decimals(amount) * 100).cast("bigint")


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is infinite or NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def whole_or_null(value: ColumnOrName) -> Column:
    """Cast a number to bigint, returning null if it is NaN, infinite, out of range or fractional."""
    value = as_column(value)
    return when((value % 1 == 0) & (value < 2.0**63), value.try_cast("bigint"))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)
