"""Weather domain models: transform raw text readings into hourly and daily weather in US units."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.functions.clock import day_start, hour_start
from lakemarts.functions.parsing import is_time, parse_number
from lakemarts.functions.weather import (
    celsius_to_fahrenheit,
    mm_to_inches,
    mps_to_mph,
    precipitation_inches,
)
from lakemarts.schemas import LOAD_TIME

STATION_HOUR_KEY = ("station_id", "observation_hour")

# The minimum and maximum temperature expected from a working sensor in the city.
PLAUSIBLE_TEMP_RANGE_F = (-30, 120)


@dataclass(frozen=True)
class Station:
    """A weather station's ID in the raw table and its published attributes."""

    station_id: str
    common_name: str | None = None
    iata_code: str | None = None
    latitude: float | None = None
    longitude: float | None = None
    city: str | None = None


# The reference station for city-wide weather.
CITY_STATION = Station(
    "USW00014732", "LaGuardia Airport", "LGA", 40.7769, -73.8740, "Queens, New York"
)


def all_readings(raw: DataFrame) -> DataFrame:
    """Parse all stations' readings that have a valid timestamp into Fahrenheit, mph and inches.

    Non-numeric strings become null. Duplicates and implausible values are kept.
    """
    timestamp = F.col("date").try_cast("timestamp_ntz")
    return raw.filter(is_time("date")).select(
        F.col("station").alias("station_id"),
        "station_name",
        timestamp.alias("observation_timestamp"),
        hour_start(timestamp).alias("observation_hour"),
        celsius_to_fahrenheit(parse_number("temperature")).alias("temperature_f"),
        parse_number("relative_humidity").alias("relative_humidity_pct"),
        mps_to_mph(parse_number("wind_speed")).alias("wind_speed_mph"),
        mps_to_mph(parse_number("wind_gust")).alias("wind_gust_mph"),
        precipitation_inches("precipitation").alias("precipitation_in"),
        mm_to_inches(parse_number("snow_depth")).alias("snow_depth_in"),
        F.col("sky_condition").alias("sky_conditions"),
        F.col("pres_wx_mw1").alias("weather_type"),
        LOAD_TIME,
    )


def stg_weather(raw: DataFrame, station: Station = CITY_STATION) -> DataFrame:
    """Stage one station's readings. Filter pushdown avoids parsing other stations' rows."""
    return all_readings(raw.filter(F.col("station") == station.station_id))


def fct_weather_hourly(readings: DataFrame) -> DataFrame:
    """Build the published hourly weather fact table, keeping every reading in each hour."""
    return readings.select(*schemas.FCT_WEATHER_HOURLY.names)


def dim_weather_stations(
    readings: DataFrame, station: Station = CITY_STATION
) -> DataFrame:
    """Build the station dimension: one row per reported station name, with static attributes."""
    station_names = readings.select("station_id", "station_name").distinct()
    return station_names.withColumns(
        {
            field.name: F.lit(getattr(station, field.name)).cast(field.dataType)
            for field in schemas.DIM_WEATHER_STATIONS
            if field.name not in station_names.columns
        }
    )


def agg_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate weather by station and day, weighting readings equally even if they share an hour.

    Null precipitation counts as zero. The dominant sky condition is the most frequent one, with
    ties broken by the smallest value.
    """
    avg_cols = ("temperature_f", "relative_humidity_pct", "wind_speed_mph")
    day = F.to_date("observation_hour").alias("day")
    # Sky conditions are free text. Pre-aggregating by condition finds the most frequent one without
    # holding all of a day's conditions in memory, which Spark's ``mode`` would do.
    subtotals = readings.groupBy(day, "station_id", "sky_conditions").agg(
        F.count("sky_conditions").alias("sky_count"),
        F.min("temperature_f").alias("lowest"),
        F.max("temperature_f").alias("highest"),
        F.sum("precipitation_in").alias("inches"),
        *(F.sum(name).alias(f"{name}_sum") for name in avg_cols),
        *(F.count(name).alias(f"{name}_count") for name in avg_cols),
    )

    def mean(column: str) -> Column:
        return F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))

    most_frequent = F.min(F.struct(-F.col("sky_count"), "sky_conditions"))
    return subtotals.groupBy(day_start("day").alias("weather_date"), "station_id").agg(
        mean("temperature_f").alias("avg_temp_f"),
        F.min("lowest").alias("min_temp_f"),
        F.max("highest").alias("max_temp_f"),
        F.coalesce(F.sum("inches"), F.lit(0.0)).alias("total_precip_in"),
        mean("relative_humidity_pct").alias("avg_humidity_pct"),
        mean("wind_speed_mph").alias("avg_wind_mph"),
        most_frequent["sky_conditions"].alias("dominant_sky_condition"),
    )


def latest_reading_order(*tie_breakers: str) -> list[Column]:
    """Return descending sort keys for readings: observation time, load time, then tie-breakers."""
    return [
        F.desc_nulls_last(name)
        for name in ("observation_timestamp", LOAD_TIME, *tie_breakers)
    ]
