"""Queries for staging models, published tables and the pipelines that build them."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.analytics.reconciliation import reconcile_days
from lakemarts.functions.clock import timestamp_ntz_literal
from lakemarts.functions.keys import NULL_MARKER
from lakemarts.models import trips, weather
from lakemarts.plans import (
    checked_trips,
    domains,
    refresh,
    restatement,
    trip_facts,
    trip_versions,
)
from lakemarts.plans.dashboards import refresh_extracts
from lakemarts.plans.views import MartViews
from lakemarts.queries import PREVIOUS_RUN_TIMES, RESTATED_FROM, SCHEDULED_RUN_TIME
from lakemarts.schemas import LOAD_TIME
from lakemarts.sources.inputs import InputTables
from lakemarts.sources.landing import landed_table
from lakemarts.sources.warehouse import Warehouse

_BUILD_INPUTS = ("raw_trips", "raw_weather", "taxi_zones")


def stage_trips(
    spark: SparkSession, data_dir: str, null_text: str = NULL_MARKER
) -> DataFrame:
    """Return valid trips with timestamps, readable column names and a surrogate key."""
    return trips.stg_trips(InputTables(spark, data_dir)["raw_trips"], null_text)


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city station's readings with parsed timestamps and numbers, in US units."""
    return MartViews.over(spark, data_dir).stg_weather


def weather_station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station dimension, with one row per name reported by the city station."""
    return MartViews.over(spark, data_dir).dim_weather_stations


def all_stations_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather for all stations, not just the city station."""
    return weather.agg_daily_weather(MartViews.over(spark, data_dir).all_readings)


def hourly_demand_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip count, fare and distance joined with hourly weather."""
    return MartViews.over(spark, data_dir).mart_hourly_demand_vs_temperature


def trip_weather_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip enriched with calendar fields, tip rate and pickup-hour weather."""
    return (
        MartViews.over(spark, data_dir)
        .sharing("fct_weather_hourly")
        .mart_trip_weather_detail
    )


def weather_hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city station's hourly fact table and return its stored rows."""
    warehouse = Warehouse.temporary(spark)
    domains.publish_hourly_weather(
        warehouse, InputTables(spark, data_dir)["raw_weather"]
    )
    return warehouse["fct_weather_hourly"]


def build_trip_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trips domain and return its daily revenue by zone."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    domains.build_trips(warehouse, inputs["raw_trips"], inputs["taxi_zones"])
    return warehouse["agg_daily_revenue_by_zone"]


def build_weather_marts(
    spark: SparkSession, data_dir: str, station: weather.Station = weather.CITY_STATION
) -> DataFrame:
    """Build the weather domain and return the station's daily weather."""
    warehouse = Warehouse.temporary(spark)
    domains.build_weather(
        warehouse, InputTables(spark, data_dir)["raw_weather"], station
    )
    return warehouse["agg_daily_weather"]


def build_derived_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three domains and return each zone's daily demand with that day's weather."""
    warehouse = Warehouse.temporary(spark)
    refresh.build_marts(warehouse, InputTables(spark, data_dir))
    return warehouse["mart_trip_demand_weather"]


def refresh_all_marts(
    spark: SparkSession, data_dir: str, now: datetime = SCHEDULED_RUN_TIME
) -> DataFrame:
    """Run the scheduled refresh and report each table's build status and size."""
    warehouse = Warehouse.temporary(spark)
    outcomes = refresh.refresh_marts(warehouse, InputTables(spark, data_dir), now)
    return refresh.refresh_report(warehouse, outcomes)


def files_to_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed records, build all marts and return the dashboard's daily metrics."""
    inputs = InputTables(spark, data_dir)
    return refresh.run_daily_demand_pipeline(
        Warehouse.temporary(spark),
        landed_table(inputs, "landed_trips"),
        landed_table(inputs, "landed_weather"),
        inputs["taxi_zones"],
    )


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, write an extract for each dashboard panel and return the row counts."""
    warehouse = Warehouse.temporary(spark)
    refresh.build_marts(warehouse, InputTables(spark, data_dir))
    return refresh_extracts(warehouse)


def trips_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trip fact table from all raw rows and return it."""
    warehouse = Warehouse.temporary(spark)
    trip_facts.rebuild_trip_facts(warehouse, InputTables(spark, data_dir)["raw_trips"])
    return warehouse["fct_trips"]


def trips_incremental_load(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = PREVIOUS_RUN_TIMES,
) -> DataFrame:
    """Return the fact table after an incremental load at each of ``run_times`` and a final load."""
    warehouse = Warehouse.temporary(spark)
    raw_trips = InputTables(spark, data_dir)["raw_trips"]
    for run_time in sorted(run_times):
        trips_as_of_run = raw_trips.filter(
            F.col(LOAD_TIME) < timestamp_ntz_literal(run_time)
        )
        trip_facts.load_new_trip_facts(warehouse, trips_as_of_run)
    trip_facts.load_new_trip_facts(warehouse, raw_trips)
    return warehouse["fct_trips"]


def trips_merge_upsert(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = PREVIOUS_RUN_TIMES,
) -> DataFrame:
    """Upsert the trips loaded between consecutive runs into the fact table and return it."""
    warehouse = Warehouse.temporary(spark)
    pending_trips = InputTables(spark, data_dir)["raw_trips"]
    for run_time in sorted(run_times):
        is_loaded = F.col(LOAD_TIME) < timestamp_ntz_literal(run_time)
        trip_facts.merge_trip_facts(warehouse, pending_trips.filter(is_loaded))
        pending_trips = pending_trips.filter(~is_loaded)
    trip_facts.merge_trip_facts(warehouse, pending_trips)
    return warehouse["fct_trips"]


def publish_checked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid trips, quarantine invalid ones and return outcome counts by load day."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    checked_trips.publish_checked_trips(
        warehouse, inputs["raw_trips"], inputs["taxi_zones"]
    )
    return checked_trips.outcomes_by_load_day(warehouse)


def reconcile_published_marts(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Publish all tables twice, then read them as plain Parquet and reconcile daily metrics."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    for tables in (_inputs_as_of(inputs, PREVIOUS_RUN_TIMES[-1]), inputs):
        refresh.build_marts(warehouse, tables, full_refresh=True)
    return reconcile_days(spark, warehouse.published_folder.uri, day)


def restate_demand_weather(
    spark: SparkSession, data_dir: str, since: datetime = RESTATED_FROM
) -> DataFrame:
    """Restate a stored daily mart with the latest loads and return its rows before and after."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    restatement.build_mart(warehouse, _inputs_as_of(inputs, since))
    return restatement.restate_mart(warehouse, inputs, since)


def snapshot_trip_versions(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = PREVIOUS_RUN_TIMES,
) -> DataFrame:
    """Snapshot trip charges at each of ``run_times`` and at the end, and return the history."""
    warehouse = Warehouse.temporary(spark)
    inputs = InputTables(spark, data_dir)
    for tables in (
        *(_inputs_as_of(inputs, run_time) for run_time in sorted(run_times)),
        inputs,
    ):
        trip_versions.record_trip_versions(warehouse, tables["raw_trips"])
    return warehouse[trip_versions.TABLE].drop("pickup_datetime")


def _inputs_as_of(inputs: InputTables, cutoff: datetime) -> dict[str, DataFrame]:
    """Return the build inputs as of ``cutoff``; tables without a load timestamp are unfiltered."""
    is_loaded = F.col(LOAD_TIME) < timestamp_ntz_literal(cutoff)
    available_inputs = {name: inputs[name] for name in _BUILD_INPUTS if name in inputs}
    return {
        name: df.filter(is_loaded) if LOAD_TIME in df.columns else df
        for name, df in available_inputs.items()
    }
