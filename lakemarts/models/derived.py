"""Cross-domain marts, built only from the published tables of the trips and weather domains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.functions.clock import iso_weekday
from lakemarts.functions.weather import (
    DEFAULT_CATEGORY,
    daily_category,
    hourly_category,
)
from lakemarts.models.pickups import (
    aggregate_by_hour,
    pickup_date,
    pickup_hour_of_day,
    pickup_hour_join_condition,
)
from lakemarts.models.trips import hourly_demand, tip_rate
from lakemarts.operators.counted import WEIGHT_COLUMN
from lakemarts.operators.joins import broadcast_if_small

HOURLY_MEASURES = (
    "temperature_f",
    "precipitation_in",
    "wind_speed_mph",
    "relative_humidity_pct",
)


def mart_trip_demand_weather(
    daily_revenue: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Join each zone's daily demand and revenue to daily weather, dropping days with no readings."""
    weather = daily_weather.drop("station_id").withColumn(
        "weather_category", daily_category("total_precip_in", "max_temp_f")
    )
    return daily_revenue.join(
        weather.withColumnRenamed("weather_date", "trip_date"), "trip_date"
    )


def mart_hourly_demand_vs_temperature(
    trips: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Join each weather reading to the trip demand for its hour, dropping hours with no trips.

    An hour with two readings produces two rows, each with the hour's full trip count.
    """
    join_condition = F.col("trip_hour") == F.col("observation_hour")
    joined = hourly_demand(trips).join(hourly_weather, join_condition)
    return joined.select(*schemas.MART_HOURLY_DEMAND_VS_TEMPERATURE.names)


def mart_trip_weather_detail(trips: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Enrich each trip with calendar fields, its tip rate and the weather for its pickup hour."""
    joined = with_hourly_weather(trips, hourly_weather)
    return _with_trip_attributes(joined).select(*schemas.MART_TRIP_WEATHER_DETAIL.names)


def counted_trip_weather(trips: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Build :func:`mart_trip_weather_detail` as a weighted table, without the weather measures.

    Each trip gets one row per weather category in its pickup hour, with the number of readings in
    ``_copies``. This caps join fan-out at five rows per trip, regardless of the reading count.
    """
    category_counts = broadcast_if_small(
        hourly_weather.groupBy("observation_hour", _weather_category()).count()
    )
    weighted = trips.join(
        category_counts, pickup_hour_join_condition(trips, "observation_hour"), "left"
    ).withColumns(
        {
            "weather_category": F.coalesce("weather_category", F.lit(DEFAULT_CATEGORY)),
            WEIGHT_COLUMN: F.coalesce("count", F.lit(1)),
        }
    )
    columns = [
        name
        for name in schemas.MART_TRIP_WEATHER_DETAIL.names
        if name not in HOURLY_MEASURES
    ]
    return _with_trip_attributes(weighted).select(*columns, WEIGHT_COLUMN)


def payment_counts_by_weather(trips: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Return the trip-level mart's ``payment_type`` and ``weather_category`` as a weighted table.

    Trips are pre-aggregated by hour, so only the counts are joined to the readings.
    """
    hourly_counts = aggregate_by_hour(
        trips, F.count("*").alias(WEIGHT_COLUMN), by=[F.col("payment_type")]
    )
    joined = hourly_counts.join(
        hourly_weather, F.col("trip_hour") == F.col("observation_hour"), "left"
    )
    return joined.select("payment_type", _weather_category(), WEIGHT_COLUMN)


def with_hourly_weather(trips: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Add the weather measures and ``weather_category`` for each trip's pickup hour.

    A trip appears once per reading in its hour, or once with null measures if there is none.
    ``trips`` may be a stream, and is not shuffled if the weather table is small enough to broadcast.
    """
    weather = broadcast_if_small(
        hourly_weather.select("observation_hour", *HOURLY_MEASURES)
    )
    return (
        trips.join(
            weather, pickup_hour_join_condition(trips, "observation_hour"), "left"
        )
        .drop("observation_hour")
        .withColumn("weather_category", _weather_category())
    )


def _weather_category() -> Column:
    return hourly_category("precipitation_in", "temperature_f").alias(
        "weather_category"
    )


def _with_trip_attributes(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "trip_date": pickup_date(trips),
            "pickup_hour": pickup_hour_of_day(trips),
            "day_of_week": iso_weekday(pickup_date(trips)),
            "tip_rate": tip_rate(),
        }
    )
