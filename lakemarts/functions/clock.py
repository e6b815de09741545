"""Wall-clock arithmetic on ``timestamp_ntz`` values.

Trips and weather readings use local timestamps without a time zone. Spark's ``date_trunc``,
``timestamp_micros`` and ``timestamp_diff`` convert through the session time zone, which shifts
timestamps in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName, as_column
from lakemarts.functions.arithmetic import floor_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"expected a time without a zone, got {value.isoformat()}")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def add_periods(timestamp: ColumnOrName, count: Column | int, unit: str) -> Column:
    """Add ``count`` units (e.g. hours or months) to a date or timestamp, as a ``timestamp_ntz``."""
    return F.timestamp_add(
        unit.upper(), F.lit(count), as_column(timestamp).cast("timestamp_ntz")
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    micros = to_epoch_micros(timestamp)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def day_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight."""
    return F.to_date(timestamp).cast("timestamp_ntz")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(timestamp) + 1


def count_minute_boundaries(
    start_micros: ColumnOrName, end_micros: ColumnOrName
) -> Column:
    """Count the minute boundaries crossed between two times: 10:00:50 to 10:01:10 returns 1."""
    return floor_divide(end_micros, MICROS_PER_MINUTE) - floor_divide(
        start_micros, MICROS_PER_MINUTE
    )
