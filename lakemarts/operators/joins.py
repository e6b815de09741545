"""Helpers for joining a large table to a lookup table that is usually, but not always, small."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DecimalType,
    StringType,
    StructField,
)

from lakemarts.functions import exact_column
from lakemarts.settings import BROADCAST_LIMIT_BYTES

_ROW_OVERHEAD_BYTES = 48
_SLOT_BYTES = 8


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its measured size is within the configured limit.

    Spark cannot tell that a filter on a large table is highly selective, and would shuffle the
    other side of the join before finding out. Measuring first avoids that shuffle. Larger lookups
    fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def is_broadcastable(lookup: DataFrame) -> bool:
    """Eagerly estimate the table's size and return whether it is within the broadcast limit."""
    row_bytes = sum(
        map(_estimate_field_bytes, lookup.schema),
        F.lit(_ROW_OVERHEAD_BYTES).cast("bigint"),
    )
    (total_bytes,) = lookup.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= BROADCAST_LIMIT_BYTES.of(lookup.sparkSession)


def anti_join_null_safe(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``keys``, using null-safe equality."""
    # An anti join can only split skewed partitions on the left, so deduplicate keys on the right.
    return join_null_safe(df, keys.select(*on).distinct(), on, "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on shared column names using null-safe equality, keeping the left side's join keys."""
    aliases = {name: f"__right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def _estimate_field_bytes(field: StructField) -> Column | int:
    """Return an upper bound on the in-memory size of one field value in a broadcast table."""
    value = exact_column(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return 2 * _SLOT_BYTES + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(field.dataType, DecimalType):
        return 3 * _SLOT_BYTES
    if isinstance(field.dataType, AtomicType):
        return _SLOT_BYTES
    # A nested value's element count is bounded by the length of its string representation.
    return _SLOT_BYTES * F.coalesce(
        F.octet_length(value.cast("string")), F.lit(1)
    ).cast("bigint")
