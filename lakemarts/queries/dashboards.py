"""Queries for individual dashboard panels, computed directly from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemarts.analytics import daily_panels, hourly_panels
from lakemarts.models.derived import payment_counts_by_weather
from lakemarts.plans.views import MartViews


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue and average fare per day."""
    return daily_panels.daily_trip_summary(MartViews.over(spark, data_dir).zone_days)


def trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, total revenue and average fare."""
    return daily_panels.trip_kpis(MartViews.over(spark, data_dir).zone_days)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by trip count, with their revenue."""
    return daily_panels.top_pickup_zones(
        MartViews.over(spark, data_dir).agg_daily_revenue_by_zone
    )


def daily_weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature range, precipitation, humidity and wind speed per day."""
    return daily_panels.daily_weather_series(
        MartViews.over(spark, data_dir).agg_daily_weather
    )


def weather_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature, total precipitation and mean wind speed."""
    return daily_panels.weather_kpis(MartViews.over(spark, data_dir).agg_daily_weather)


def daily_demand_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-wide daily trips and revenue with each day's weather."""
    return daily_panels.daily_demand_weather(_daily_mart(spark, data_dir))


def combined_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the days that have both trip and weather data."""
    return daily_panels.combined_kpis(_daily_mart(spark, data_dir))


def trips_by_weather_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips per daily weather category."""
    return daily_panels.trips_by_weather_category(_daily_mart(spark, data_dir))


def trips_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips per five-degree band of daily mean temperature."""
    return daily_panels.trips_by_temperature_band(_daily_mart(spark, data_dir))


def rainy_vs_dry_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily demand with and without precipitation."""
    return daily_panels.rainy_vs_dry_days(_daily_mart(spark, data_dir))


def wind_chill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand with the feels-like temperature."""
    return daily_panels.wind_chill_demand(_daily_mart(spark, data_dir))


def borough_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each borough's demand per zone between dry and rainy days."""
    views = MartViews.over(spark, data_dir)
    return daily_panels.borough_weather_sensitivity(views.mart_trip_demand_weather)


def service_zone_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand per zone across three service zones, by weather category."""
    views = MartViews.over(spark, data_dir)
    return daily_panels.service_zone_sensitivity(views.mart_trip_demand_weather)


def tip_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tip and tip rate per daily weather category."""
    return daily_panels.tip_rate_by_weather(_daily_mart(spark, data_dir))


def duration_fare_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average duration and fare per daily weather category."""
    return daily_panels.duration_fare_by_weather(_daily_mart(spark, data_dir))


def hourly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip counts and temperature, ordered by time."""
    return hourly_panels.hourly_demand_series(_hourly_mart(spark, data_dir))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average demand by hour of day."""
    return hourly_panels.demand_by_hour(_hourly_mart(spark, data_dir))


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average demand by hour of day and day of week."""
    return hourly_panels.demand_heatmap(_hourly_mart(spark, data_dir))


def demand_by_precip_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average hourly demand by precipitation intensity."""
    return hourly_panels.demand_by_precip_bucket(_hourly_mart(spark, data_dir))


def rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which it rained during an hour with trips."""
    return hourly_panels.rainy_days(_hourly_mart(spark, data_dir))


def rainy_day_drilldown(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return hourly trips and precipitation on rainy days, optionally filtered to ``day``."""
    return hourly_panels.rainy_day_drilldown(_hourly_mart(spark, data_dir), day)


def rain_effect_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand in rainy and dry hours by hour of day, on days with precipitation."""
    views = MartViews.over(spark, data_dir).sharing("fct_weather_hourly")
    # Every day in the hourly mart has trips, so daily weather can be used instead of the daily mart.
    daily_weather = views.agg_daily_weather.withColumnRenamed(
        "weather_date", "trip_date"
    )
    return hourly_panels.rain_effect_by_hour(
        views.mart_hourly_demand_vs_temperature, daily_weather
    )


def payment_mix_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card and cash shares of trips by pickup-hour weather."""
    views = MartViews.over(spark, data_dir)
    payment_counts = payment_counts_by_weather(
        views.valid_trips, views.fct_weather_hourly
    )
    return hourly_panels.payment_mix_by_weather(payment_counts)


def _daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return MartViews.over(spark, data_dir).zone_day_weather


def _hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return MartViews.over(spark, data_dir).mart_hourly_demand_vs_temperature
