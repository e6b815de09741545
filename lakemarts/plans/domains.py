"""Build and publish each domain's tables. Each build can run on its own and is safe to rerun."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakemarts import schemas
from lakemarts.models import derived, trips, weather
from lakemarts.plans.trip_facts import load_new_trip_facts, rebuild_trip_facts
from lakemarts.session import materialized
from lakemarts.sources.csv_files import load_seed
from lakemarts.sources.warehouse import Warehouse

DOMAIN_TABLES = {
    "trips": ("fct_trips", "dim_pickup_zones", "agg_daily_revenue_by_zone"),
    "weather": ("fct_weather_hourly", "dim_weather_stations", "agg_daily_weather"),
    "derived": (
        "mart_trip_demand_weather",
        "mart_hourly_demand_vs_temperature",
        "mart_trip_weather_detail",
    ),
}


@dataclass(frozen=True)
class TripBuildResult:
    """The newly published ``fct_trips`` and the input for the hourly demand aggregation."""

    facts: DataFrame
    hours: DataFrame


def publish_zone_seed(warehouse: Warehouse, csv_path: str) -> None:
    """Overwrite ``dim_pickup_zones`` from a zone lookup CSV file with a header row."""
    taxi_zones = load_seed(warehouse.spark, csv_path, schemas.TAXI_ZONES)
    warehouse.publish(dim_pickup_zones=trips.dim_pickup_zones(taxi_zones))


def build_trips(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    taxi_zones: DataFrame,
    full_refresh: bool = False,
    with_hours: bool = False,
) -> TripBuildResult:
    """Incrementally load or rebuild the fact table, then overwrite the domain's other tables.

    ``with_hours`` computes hourly totals in the same pass as the daily totals, which saves a scan
    of the fact table if :func:`build_derived` runs next.
    """
    update_facts = rebuild_trip_facts if full_refresh else load_new_trip_facts
    update_facts(warehouse, raw_trips)
    facts = daily_input = hourly_input = warehouse["fct_trips"]
    if with_hours:
        subtotals = materialized(trips.compute_subtotals(facts), split_by="is_hourly")
        daily_input = subtotals.filter("NOT is_hourly")
        hourly_input = subtotals.filter("is_hourly")
    labels = trips.zone_labels(taxi_zones)
    daily_revenue = trips.agg_daily_revenue_by_zone(daily_input, labels)
    warehouse.publish(agg_daily_revenue_by_zone=daily_revenue)
    # Publish this last because taxi_zones may be read from the table being overwritten.
    warehouse.publish(dim_pickup_zones=trips.dim_pickup_zones(taxi_zones))
    return TripBuildResult(facts, hourly_input)


def publish_hourly_weather(
    warehouse: Warehouse,
    raw_weather: DataFrame,
    station: weather.Station = weather.CITY_STATION,
) -> None:
    """Overwrite ``fct_weather_hourly`` with the station's readings."""
    readings = weather.fct_weather_hourly(weather.stg_weather(raw_weather, station))
    # Each raw file holds few rows for one station, so rebalance to avoid writing small files.
    warehouse.publish(fct_weather_hourly=readings.hint("rebalance"))


def build_weather(
    warehouse: Warehouse,
    raw_weather: DataFrame,
    station: weather.Station = weather.CITY_STATION,
) -> None:
    """Overwrite the weather tables. Only the hourly fact table's build scans the raw table."""
    publish_hourly_weather(warehouse, raw_weather, station)
    readings = warehouse["fct_weather_hourly"]
    warehouse.publish(
        dim_weather_stations=weather.dim_weather_stations(readings, station),
        agg_daily_weather=weather.agg_daily_weather(readings),
    )


def build_derived(warehouse: Warehouse, built: TripBuildResult | None = None) -> None:
    """Overwrite the cross-domain marts using only the published trip and weather tables.

    When running right after :func:`build_trips`, pass its result to reuse its ``fct_trips`` read.
    """
    facts = built.facts if built else warehouse["fct_trips"]
    readings = warehouse["fct_weather_hourly"]
    hourly_inputs = (built.hours if built else facts, readings)
    daily_inputs = (
        warehouse["agg_daily_revenue_by_zone"],
        warehouse["agg_daily_weather"],
    )
    warehouse.publish(
        mart_trip_demand_weather=derived.mart_trip_demand_weather(*daily_inputs),
        mart_hourly_demand_vs_temperature=derived.mart_hourly_demand_vs_temperature(
            *hourly_inputs
        ),
        mart_trip_weather_detail=derived.mart_trip_weather_detail(facts, readings),
    )
