"""Queries that run a streaming job over an entire raw table and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lakemarts.plans.views import MartViews
from lakemarts.sources.inputs import InputTables
from lakemarts.sources.warehouse import Warehouse
from lakemarts.streaming import live


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trip stream into trip count, fare and distance per clock hour."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    live.maintain_hourly_demand(
        warehouse, inputs.stream("raw_trips")
    ).awaitTermination()
    return warehouse[live.HOURLY_DEMAND]


def stream_daily_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trip stream into daily revenue by zone, including all late-arriving trips."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    job = live.maintain_daily_zone_revenue(
        warehouse, inputs.stream("raw_trips"), MartViews(inputs)
    )
    job.awaitTermination()
    return warehouse[live.DAILY_REVENUE]


def stream_trip_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming trips with pickup-hour weather and append them to a table."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    views = MartViews(inputs).sharing("fct_weather_hourly")
    live.tag_trips_with_weather(
        warehouse, inputs.stream("raw_trips"), views
    ).awaitTermination()
    return warehouse[live.TRIP_WEATHER]


def stream_station_hour_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading for each station and hour from the weather stream."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    live.maintain_station_hours(
        warehouse, inputs.stream("raw_weather")
    ).awaitTermination()
    return warehouse[live.STATION_HOURS]
