"""Generate number series, date spines and small DataFrames of literals."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.functions.clock import add_periods, timestamp_ntz_literal

_MONTHS_PER_PERIOD = {"year": 12, "quarter": 3, "month": 1}
_PERIOD_LENGTHS = {
    "week": timedelta(weeks=1),
    "day": timedelta(days=1),
    "hour": timedelta(hours=1),
    "minute": timedelta(minutes=1),
    "second": timedelta(seconds=1),
}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a ``generated_number`` column from 1 to ``upper_bound``, inclusive."""
    if upper_bound < 1:
        raise ValueError(f"the upper bound must be at least 1, got {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(spark: SparkSession, datepart: str, start: date, end: date) -> DataFrame:
    """Return one row per period from ``start`` up to, but excluding, the period containing ``end``.

    The ``date_<datepart>`` column holds dates if ``start`` is a date and the grain is a day or
    coarser, and timestamps otherwise.
    """
    periods = spark.range(_periods_between(datepart, start, end))
    return periods.select(_period_start(datepart, start, F.col("id")))


def with_date_spine(df: DataFrame, datepart: str, start: date, end: date) -> DataFrame:
    """Explode each row into one row per :func:`date_spine` period, avoiding a cross join."""
    num_periods = _periods_between(datepart, start, end)
    offsets = F.slice(F.sequence(F.lit(0), F.lit(num_periods)), 1, num_periods)
    exploded_df = df.withColumn("__step", F.explode(offsets))
    return exploded_df.select(
        _period_start(datepart, start, F.col("__step")), "*"
    ).drop("__step")


def constant_rows(spark: SparkSession, **columns: Iterable[Any]) -> DataFrame:
    """Build a small DataFrame column by column. Unlike ``createDataFrame``, it runs in the JVM."""
    arrays = [F.lit(list(values)).alias(name) for name, values in columns.items()]
    return spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*arrays)))


def _periods_between(datepart: str, start: date, end: date) -> int:
    return max(0, _period_number(datepart, end) - _period_number(datepart, start))


def _period_number(datepart: str, value: date) -> int:
    """Return the index of the period containing ``value``. Weeks count from Monday, 0001-01-01."""
    if datepart in _MONTHS_PER_PERIOD:
        return (value.year * 12 + value.month - 1) // _MONTHS_PER_PERIOD[datepart]
    if datepart not in _PERIOD_LENGTHS:
        supported = [*_MONTHS_PER_PERIOD, *_PERIOD_LENGTHS]
        raise ValueError(f"datepart must be one of {supported}, got {datepart!r}")
    timestamp = (
        value if isinstance(value, datetime) else datetime.combine(value, time())
    )
    return (timestamp - datetime.min) // _PERIOD_LENGTHS[datepart]


def _period_start(datepart: str, start: date, offset: Column) -> Column:
    timestamp = add_periods(timestamp_ntz_literal(start), offset, datepart)
    has_time_of_day = isinstance(start, datetime) or datepart in (
        "hour",
        "minute",
        "second",
    )
    return (timestamp if has_time_of_day else F.to_date(timestamp)).alias(
        f"date_{datepart}"
    )
