"""Arithmetic expressions that handle nulls, division by zero and non-finite values."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName, as_column


def safe_add(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Add the columns, treating null as 0."""
    return reduce(operator.add, map(_zero_if_null, others), _zero_if_null(first))


def safe_subtract(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Subtract the other columns from the first, treating null as 0."""
    return reduce(operator.sub, map(_zero_if_null, others), _zero_if_null(first))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Floor-divide an integer by a positive divisor. Exact over the full 64-bit range."""
    dividend = as_column(dividend)
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def width_bucket(
    value: ColumnOrName,
    low: Column | float,
    high: Column | float,
    num_buckets: Column | int,
) -> Column:
    """Return a value's equal-width bucket, from 1 to ``num_buckets``. Lower bounds are inclusive.

    Values below ``low`` map to 0, values at or above ``high`` to ``num_buckets + 1``, NaN to null.
    """
    return F.width_bucket(value, F.lit(low), F.lit(high), F.lit(num_buckets))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _zero_if_null(term: ColumnOrName) -> Column:
    return F.coalesce(term, F.lit(0))
