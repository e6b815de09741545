"""Weather unit conversions and the daily and hourly categories used by the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName, as_column
from lakemarts.functions.parsing import parse_number

# Unit conversion factors, and the code and substitute value for trace precipitation.
MPH_PER_METRE_PER_SECOND = 2.23694
MILLIMETRES_PER_INCH = 25.4
TRACE_CODE = "T"
TRACE_INCHES = 0.001

WEATHER_CATEGORIES = ("rainy", "freezing", "cold", "hot", "mild")
DEFAULT_CATEGORY = "mild"


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """Convert degrees Celsius to degrees Fahrenheit."""
    return celsius * 9 / 5 + 32


def mps_to_mph(metres_per_second: Column) -> Column:
    """Convert metres per second to miles per hour."""
    return metres_per_second * MPH_PER_METRE_PER_SECOND


def mm_to_inches(millimetres: Column) -> Column:
    """Convert millimetres to inches."""
    return millimetres / MILLIMETRES_PER_INCH


def precipitation_inches(raw_value: ColumnOrName) -> Column:
    """Convert a raw precipitation string (millimetres or the trace code) to inches."""
    is_trace = as_column(raw_value) == TRACE_CODE
    return F.when(is_trace, TRACE_INCHES).otherwise(
        mm_to_inches(parse_number(raw_value))
    )


def daily_category(total_inches: ColumnOrName, max_fahrenheit: ColumnOrName) -> Column:
    """Classify daily weather. Rain takes precedence over temperature; unknown days are ``mild``."""
    max_temp = as_column(max_fahrenheit)
    return _first_category(
        as_column(total_inches) > 0.1, max_temp < 32, max_temp < 50, max_temp >= 85
    )


def hourly_category(
    precipitation_in: ColumnOrName, temperature_f: ColumnOrName
) -> Column:
    """Classify hourly weather. Thresholds differ from the daily ones; even a trace is ``rainy``."""
    temp = as_column(temperature_f)
    is_rainy = as_column(precipitation_in) > 0
    return _first_category(is_rainy, temp < 32, temp < 45, temp > 75)


def feels_like(temperature_f: ColumnOrName, wind_mph: ColumnOrName) -> Column:
    """Return the Fahrenheit wind chill where defined (<= 50 F, > 3 mph), else the temperature."""
    temp = as_column(temperature_f)
    wind = as_column(wind_mph)
    wind_factor = F.pow(wind, 0.16)
    # Coefficients of the North American wind chill index.
    wind_chill = (
        35.74 + 0.6215 * temp - 35.75 * wind_factor + 0.4275 * temp * wind_factor
    )
    return F.when((temp <= 50) & (wind > 3), wind_chill).otherwise(temp)


def _first_category(
    is_rainy: Column, is_freezing: Column, is_cold: Column, is_hot: Column
) -> Column:
    return (
        F.when(is_rainy, "rainy")
        .when(is_freezing, "freezing")
        .when(is_cold, "cold")
        .when(is_hot, "hot")
        .otherwise(DEFAULT_CATEGORY)
    )
