"""Table-level and group-level data quality checks. Null keys form their own group.

All checks use partial aggregation before the shuffle, so skewed groups add no extra cost.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName
from lakemarts.functions.clock import (
    MICROS_PER_HOUR,
    add_periods,
    to_epoch_micros,
    timestamp_ntz_literal,
)
from lakemarts.operators.counted import count_rows

GroupBy = Sequence[ColumnOrName]


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their row counts in ``n_records``."""
    return unique_combination_of_columns(rows.filter(F.isnotnull(column)), [column])


def unique_combination_of_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate composite keys with their ``n_records``, treating nulls as equal."""
    counts = rows.groupBy(*columns).agg(count_rows(rows).alias("n_records"))
    return counts.filter(F.col("n_records") > 1)


def at_least_one(rows: DataFrame, column: str, group_by: GroupBy = ()) -> DataFrame:
    """Return groups with no non-null value in ``column``, along with their ``n_records``.

    Without ``group_by``, an empty table also fails.
    """
    groups = rows.groupBy(*group_by).agg(
        count_rows(rows).alias("n_records"), F.count(column).alias("__filled")
    )
    return groups.filter(F.col("__filled") == 0).drop("__filled")


def not_constant(rows: DataFrame, column: str, group_by: GroupBy = ()) -> DataFrame:
    """Return groups with exactly one distinct non-null value, reported as ``constant_value``.

    Comparing the min and max avoids the extra shuffle of a distinct count.
    """
    groups = rows.groupBy(*group_by).agg(
        F.min(column).alias("constant_value"), F.max(column).alias("__greatest")
    )
    return groups.filter(F.col("constant_value") == F.col("__greatest")).drop(
        "__greatest"
    )


def not_null_proportion(
    rows: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: GroupBy = (),
) -> DataFrame:
    """Return groups whose ``not_null_proportion`` is outside the inclusive bounds."""
    proportion = F.try_divide(count_rows(rows, F.isnotnull(column)), count_rows(rows))
    groups = rows.groupBy(*group_by).agg(proportion.alias("not_null_proportion"))
    return groups.filter(~F.col("not_null_proportion").between(at_least, at_most))


def recency(
    rows: DataFrame,
    column: str,
    datepart: str,
    interval: int,
    now: datetime | None = None,
    ignore_time_component: bool = False,
    group_by: GroupBy = (),
) -> DataFrame:
    """Return groups whose ``most_recent`` time precedes ``threshold``, ``interval`` periods ago.

    ``now`` defaults to the session's current time. ``ignore_time_component`` compares dates only.
    """
    most_recent = F.max(column)
    threshold = add_periods(
        timestamp_ntz_literal(now) if now else F.localtimestamp(), -interval, datepart
    )
    if ignore_time_component:
        most_recent = F.to_date(most_recent)
        threshold = F.to_date(threshold)
    groups = rows.groupBy(*group_by).agg(most_recent.alias("most_recent"))
    return groups.withColumn("threshold", threshold).filter("most_recent < threshold")


def source_freshness(
    rows: DataFrame,
    loaded_at: str,
    now: datetime,
    warn_hours: float = 6,
    error_hours: float = 24,
) -> DataFrame:
    """Return one row with the table's row count, latest load time, age and freshness status.

    The status is ``pass``, ``warn`` or ``error``. A table that was never loaded gets ``error``.
    """
    last_loaded_at = F.max(loaded_at)
    age_hours = (
        to_epoch_micros(timestamp_ntz_literal(now)) - to_epoch_micros(last_loaded_at)
    ) / MICROS_PER_HOUR
    status = (
        F.when(age_hours <= warn_hours, "pass")
        .when(age_hours <= error_hours, "warn")
        .otherwise("error")
    )
    return rows.agg(
        count_rows(rows).alias("row_count"),
        last_loaded_at.alias("last_loaded_at"),
        age_hours.alias("age_hours"),
        status.alias("status"),
    )
