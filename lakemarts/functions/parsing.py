"""Strict validation and parsing of raw string fields.

Spark's casts are too permissive: they accept ``12d`` and ``NaN`` as numbers and a bare date as a
timestamp. The ``is_`` functions check whether a value is safe to cast, and propagate nulls.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName, as_column
from lakemarts.functions.arithmetic import is_finite

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_integer(text: ColumnOrName) -> Column:
    """Check for optionally signed ASCII digits that fit in a bigint, ignoring surrounding spaces."""
    text = as_column(text)
    return text.rlike(_INTEGER) & _is_castable(text, "bigint")


def is_number(text: ColumnOrName) -> Column:
    """Check for a finite decimal with optional sign and exponent, ignoring surrounding spaces."""
    text = as_column(text)
    return text.rlike(_DECIMAL) & is_finite(text.try_cast("double"))


def is_time(text: ColumnOrName, separator: str = "T") -> Column:
    """Check for a valid timestamp formatted exactly as ``yyyy-MM-dd<separator>HH:mm:ss``."""
    text = as_column(text)
    pattern = rf"\A{_DATE}{re.escape(separator)}{_TIME_OF_DAY}\z"
    return text.rlike(pattern) & _is_castable(text, "timestamp_ntz")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null unless it passes :func:`is_number`."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def _is_castable(text: Column, data_type: str) -> Column:
    return text.isNull() | text.try_cast(data_type).isNotNull()
