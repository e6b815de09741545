"""Column expressions for grouping and joining on pickup location and time.

Time expressions use epoch microseconds. Integer arithmetic is several times faster than calendar
arithmetic on timestamps, which would otherwise dominate scan time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.functions.arithmetic import floor_divide
from lakemarts.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    from_epoch_micros,
    to_epoch_micros,
)
from lakemarts.schemas import RAW_PICKUP


def pickup_zone() -> Column:
    """Return a staged trip's pickup zone as ``zone_id``."""
    return F.col("pickup_location_id").alias("zone_id")


def pickup_micros(trips: DataFrame) -> Column:
    """Return the pickup time in epoch microseconds, using the raw column if present."""
    has_raw_time = RAW_PICKUP in trips.columns
    return F.col(RAW_PICKUP) if has_raw_time else to_epoch_micros("pickup_datetime")


def pickup_date(trips: DataFrame) -> Column:
    """Return the pickup date as ``trip_date``."""
    epoch_days = floor_divide(pickup_micros(trips), MICROS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int")).alias("trip_date")


def pickup_hour_number(trips: DataFrame) -> Column:
    """Return the pickup time in whole hours since the epoch."""
    return floor_divide(pickup_micros(trips), MICROS_PER_HOUR)


def pickup_hour_of_day(trips: DataFrame) -> Column:
    """Return the pickup hour of day (0 to 23) as ``pickup_hour``."""
    return F.pmod(pickup_hour_number(trips), F.lit(24)).cast("int").alias("pickup_hour")


def pickup_hour_join_condition(trips: DataFrame, hour_col: str) -> Column:
    """Build a join condition matching the pickup hour to the hour of timestamp ``hour_col``."""
    return pickup_hour_number(trips) == floor_divide(
        to_epoch_micros(hour_col), MICROS_PER_HOUR
    )


def aggregate_by_hour(
    trips: DataFrame, *measures: Column, by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate trips by ``trip_hour``, the start of the pickup hour. Supports streaming."""
    return _aggregate_by_period(trips, "trip_hour", MICROS_PER_HOUR, by, measures)


def aggregate_by_day(
    trips: DataFrame, *measures: Column, by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate trips by ``trip_date``, the start of the pickup day. Supports streaming."""
    return _aggregate_by_period(trips, "trip_date", MICROS_PER_DAY, by, measures)


def _aggregate_by_period(
    trips: DataFrame,
    period_col: str,
    period_micros: int,
    by: Sequence[Column],
    measures: Sequence[Column],
) -> DataFrame:
    # Valid trips always have a pickup time; coalesce only makes the key non-nullable. Otherwise a
    # downstream join makes Spark convert the key for every input row just to check for nulls.
    period_index = F.coalesce(
        floor_divide(pickup_micros(trips), period_micros), F.lit(0)
    )
    totals = trips.groupBy(period_index.alias(period_col), *by).agg(*measures)
    return totals.withColumn(
        period_col, from_epoch_micros(F.col(period_col) * period_micros)
    )
