"""Audit, distribution and modeling queries that supplement the dashboards."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakemarts.analytics import (
    deliveries,
    distributions,
    forecasts,
    zone_clusters,
    zone_response,
)
from lakemarts.models.trips import STAGING_RENAMES
from lakemarts.plans.views import MartViews
from lakemarts.queries import (
    PREVIOUS_RUN_TIMES,
    HOLDOUT_START,
    PERIOD_END,
    PERIOD_START,
)
from lakemarts.schemas import RAW_TRIP_KEY
from lakemarts.sources.inputs import InputTables

MINUTES_PER_DAY = 1440


def late_trip_audit(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = PREVIOUS_RUN_TIMES,
) -> DataFrame:
    """Report daily trips and revenue that incremental runs miss compared with a full refresh."""
    return deliveries.late_trip_audit(
        InputTables(spark, data_dir)["raw_trips"], run_times
    )


def deduplicated_weather_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily trips and revenue by pickup-hour weather, deduplicating trips and hours."""
    views = MartViews.over(spark, data_dir).sharing("stg_weather")
    return deliveries.deduplicated_weather_revenue(
        views["raw_trips"], views.stg_weather
    )


def trips_lasting_at_least(
    spark: SparkSession, data_dir: str, max_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Count trips lasting at least N minutes, for each N up to ``max_minutes``."""
    trips = MartViews.over(spark, data_dir).valid_trips
    return distributions.trips_lasting_at_least(trips, max_minutes)


def zone_day_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Count daily trips per zone over a date spine, filling days without trips with zero."""
    views = MartViews.over(spark, data_dir)
    return distributions.zone_day_calendar(
        views.valid_trips, views.dim_pickup_zones, start, end
    )


def hours_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with no reading from the city's station, and the number of affected trips."""
    views = MartViews.over(spark, data_dir)
    return distributions.hours_without_weather(
        views.valid_trips, views.fct_weather_hourly
    )


def fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by payment type and $5 fare bucket, up to $100."""
    trips = MartViews.over(spark, data_dir).valid_trips
    return distributions.fare_histogram(trips, low=0.0, high=100.0, buckets=20)


def route_great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's metered distance with the great-circle distance between its zones."""
    views = MartViews.over(spark, data_dir)
    routes = distributions.route_distances(views.valid_trips, views["zone_centroids"])
    return routes.withColumnsRenamed(
        {staged: raw for raw, staged in STAGING_RENAMES.items()}
    )


def approx_daily_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct routes per day."""
    return distributions.approx_daily_routes(
        MartViews.over(spark, data_dir).valid_trips
    )


def tip_rate_quantiles_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of card tip rates by pickup-hour weather."""
    views = MartViews.over(spark, data_dir).sharing("fct_weather_hourly")
    return distributions.tip_rate_quantiles(views.counted_trip_weather)


def zone_weather_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pickup zone's daily demand against temperature and precipitation."""
    return zone_response.zone_weather_demand_fit(
        MartViews.over(spark, data_dir).zone_day_weather
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their intraday demand profile."""
    return zone_clusters.zone_demand_clusters(
        MartViews.over(spark, data_dir).valid_trips
    )


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return actual and predicted city-wide demand for each hour in the holdout set."""
    views = MartViews.over(spark, data_dir)
    return forecasts.forecast_hourly_demand(
        views.valid_trips, views.fct_weather_hourly, cutoff
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the actual and predicted duration of each trip in the holdout set."""
    views = MartViews.over(spark, data_dir)
    trips = forecasts.predict_trip_durations(
        views.valid_trips, views.fct_weather_hourly, cutoff
    )
    return trips.select(*RAW_TRIP_KEY, "trip_duration_minutes", "predicted_minutes")
