"""Orchestrate builds across all domains."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from lakemarts.analytics.daily_panels import daily_demand_weather
from lakemarts.analytics.loads import RAW_TABLES, recent_loads
from lakemarts.models.weather import CITY_STATION, Station
from lakemarts.operators.series import constant_rows
from lakemarts.operators.unions import row_counts
from lakemarts.plans.domains import (
    DOMAIN_TABLES,
    TripBuildResult,
    build_derived,
    build_trips,
    build_weather,
)
from lakemarts.session import run_concurrently
from lakemarts.sources import Tables
from lakemarts.sources.feeds import TRIP_FEED, WEATHER_FEED
from lakemarts.sources.landing import LandingSource
from lakemarts.sources.warehouse import Warehouse
from lakemarts.streaming.ingest import ingest

logger = logging.getLogger(__name__)

BUILT = "built"
SKIPPED = "skipped"
FAILED = "failed"


def build_marts(
    warehouse: Warehouse,
    inputs: Tables,
    station: Station = CITY_STATION,
    full_refresh: bool = False,
) -> None:
    """Build both domains concurrently from the raw tables and ``taxi_zones``, then the marts."""
    builds = _domain_builds(warehouse, inputs, station, full_refresh, with_hours=True)
    trip_result, _ = run_concurrently(builds["trips"], builds["weather"])
    build_derived(warehouse, trip_result)


def refresh_marts(
    warehouse: Warehouse, inputs: Tables, now: datetime, station: Station = CITY_STATION
) -> dict[str, str]:
    """Run the scheduled refresh and return ``built``, ``skipped`` or ``failed`` for each domain.

    ``inputs`` provides both raw tables, ``taxi_zones`` and ``load_history``. A domain is built if
    any of its files was loaded in the six hours up to ``now``. The two builds run concurrently, and
    an error in one is logged without stopping the other. The cross-domain marts are rebuilt only
    if both domains were built.
    """
    has_recent_load = dict(recent_loads(inputs["load_history"], now).collect())
    builds = _domain_builds(warehouse, inputs, station)
    pending = [domain for domain in builds if has_recent_load[RAW_TABLES[domain]]]
    results = run_concurrently(
        *(partial(_try_build, domain, builds[domain]) for domain in pending)
    )
    outcomes = dict.fromkeys(DOMAIN_TABLES, SKIPPED) | dict(zip(pending, results))
    if all(outcomes[domain] == BUILT for domain in builds):
        outcomes["derived"] = _try_build("derived", partial(build_derived, warehouse))
    return outcomes


def refresh_report(warehouse: Warehouse, outcomes: Mapping[str, str]) -> DataFrame:
    """Return each table's ``status`` after :func:`refresh_marts`, with ``row_count`` if built."""
    statuses = {
        name: outcomes[domain]
        for domain, names in DOMAIN_TABLES.items()
        for name in names
    }
    built = {
        name: warehouse[name] for name, status in statuses.items() if status == BUILT
    }
    status_df = constant_rows(
        warehouse.spark, table_name=statuses, status=statuses.values()
    )
    return status_df.join(
        row_counts(warehouse.spark, built, "table_name"), "table_name", "left"
    )


def run_daily_demand_pipeline(
    warehouse: Warehouse,
    trip_source: LandingSource,
    weather_source: LandingSource,
    taxi_zones: DataFrame,
    station: Station = CITY_STATION,
) -> DataFrame:
    """Ingest pending files, build every mart and return the dashboard's daily metrics."""

    def run_trips() -> None:
        ingest(warehouse, TRIP_FEED, trip_source).awaitTermination()
        build_trips(warehouse, warehouse["raw_trips"], taxi_zones)

    def run_weather() -> None:
        ingest(warehouse, WEATHER_FEED, weather_source).awaitTermination()
        build_weather(warehouse, warehouse["raw_weather"], station)

    run_concurrently(run_trips, run_weather)
    build_derived(warehouse)
    return daily_demand_weather(warehouse["mart_trip_demand_weather"])


def _domain_builds(
    warehouse: Warehouse,
    inputs: Tables,
    station: Station,
    full_refresh: bool = False,
    with_hours: bool = False,
) -> dict[str, Callable[[], TripBuildResult | None]]:
    """Return each domain's build function. A missing input fails only the build that needs it."""

    def run_trips() -> TripBuildResult:
        return build_trips(
            warehouse,
            inputs["raw_trips"],
            inputs["taxi_zones"],
            full_refresh,
            with_hours,
        )

    def run_weather() -> None:
        build_weather(warehouse, inputs["raw_weather"], station)

    return {"trips": run_trips, "weather": run_weather}


def _try_build(domain: str, build: Callable[[], object]) -> str:
    try:
        build()
    except Exception:
        logger.exception("the %s build failed", domain)
        return FAILED
    return BUILT
