"""Checks for gaps and overlaps in ordered data. No group needs to fit in a single task."""

import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemarts.functions.clock import (
    add_periods,
    day_start,
    to_epoch_micros,
    timestamp_ntz_literal,
)
from lakemarts.operators.counted import (
    WEIGHT_COLUMN,
    count_rows,
    require_unweighted,
    expand_weighted_rows,
)
from lakemarts.operators.ordering import with_lag_or_lead

# Required comparison between a range's upper bound and the next lower bound, per gap policy.
GAP_POLICIES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}

_STEPS_PER_CHUNK = 2048


def sequential_values(
    rows: DataFrame,
    column: str,
    interval: float = 1,
    datepart: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return values that are not one step after the previous value, ``previous_<column>``.

    The step is ``interval`` for numbers, or that many ``datepart`` periods for dates and times.
    The first value in a group passes, and every duplicate fails.

    Rows are first counted per value, then sorted within chunks of a few thousand steps. Only the
    first and last values of each chunk go through the window over the whole group.
    """
    value = F.col(column)
    previous_column = f"previous_{column}"
    if datepart is None:
        position, step = value, interval
    else:
        epoch = timestamp_ntz_literal(date(1970, 1, 1))
        position = to_epoch_micros(value.cast("timestamp_ntz"))
        step = to_epoch_micros(add_periods(epoch, interval, datepart))
    chunk_id = F.floor(F.try_divide(position, F.lit(step)) / _STEPS_PER_CHUNK)
    chunk_window = Window.partitionBy(*group_by, chunk_id).orderBy(column)
    group_window = Window.partitionBy(*group_by).orderBy(column)

    grouped = rows.filter(value.isNotNull()).groupBy(*group_by, column)
    lag_df = grouped.agg(count_rows(rows).alias(WEIGHT_COLUMN)).withColumns(
        {
            previous_column: F.lag(column).over(chunk_window),
            "__next": F.lead(column).over(chunk_window),
        }
    )
    is_boundary = F.isnull(previous_column) | F.isnull("__next")
    boundary_lag = F.coalesce(previous_column, F.lag(column).over(group_window))
    lag_df = lag_df.filter(~is_boundary).union(
        lag_df.filter(is_boundary).withColumn(previous_column, boundary_lag)
    )

    previous_value = (
        F.when(F.col("__copy") > 0, value)
        .otherwise(F.col(previous_column))
        .alias(previous_column)
    )
    expanded_df = expand_weighted_rows(lag_df, "__copy").select(
        *group_by, column, previous_value
    )
    if datepart is None:
        return expanded_df.filter(value != F.col(previous_column) + interval)
    return expanded_df.filter(
        value.cast("timestamp_ntz") != add_periods(previous_column, interval, datepart)
    )


def mutually_exclusive_ranges(
    rows: DataFrame,
    lower: str,
    upper: str,
    partition_by: str | None = None,
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Return ranges that have invalid bounds, overlap the next range or violate the gap policy.

    The result has the partition column, ``lower_bound``, ``upper_bound`` and ``next_lower_bound``.
    ``gaps`` between adjacent ranges are ``allowed``, ``not_allowed`` or ``required``. A range with
    a null bound fails, as does the range before a null lower bound. The last range is only checked
    for valid bounds.
    """
    if gaps not in GAP_POLICIES:
        raise ValueError(f"gaps must be one of {list(GAP_POLICIES)}, got {gaps!r}")
    group_by = [partition_by] if partition_by else []
    ranges = require_unweighted(rows).select(
        *group_by,
        F.expr(lower).alias("lower_bound"),
        F.expr(upper).alias("upper_bound"),
    )
    start, end, next_start = map(
        F.col, ("lower_bound", "upper_bound", "__next.lower_bound")
    )
    order_by = [start.asc_nulls_last(), end.asc_nulls_last()]
    lead_df = with_lag_or_lead(
        ranges, F.struct(start), order_by, "__next", group_by=group_by, following=True
    )
    has_valid_bounds = start <= end if zero_length_range_allowed else start < end
    meets_gap_policy = F.isnull("__next") | GAP_POLICIES[gaps](end, next_start)
    invalid_df = lead_df.filter(~(has_valid_bounds & meets_gap_policy).eqNullSafe(True))
    return invalid_df.select(
        *group_by, start, end, next_start.alias("next_lower_bound")
    )


def missing_dates(rows: DataFrame, column: str) -> DataFrame:
    """Return days with no rows between the min and max dates, as ``missing_date`` at midnight."""
    days = (
        rows.select(F.to_date(column).alias("day"))
        .filter(F.isnotnull("day"))
        .distinct()
    )
    date_range = days.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    missing_days = date_range.select(F.explode("days").alias("day")).join(
        days, "day", "left_anti"
    )
    return missing_days.select(day_start("day").alias("missing_date"))
