"""Incrementally update the daily demand and weather mart by restating only the affected dates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions.clock import day_start
from lakemarts.models import derived, trips
from lakemarts.models.pickups import pickup_date
from lakemarts.models.weather import CITY_STATION, Station
from lakemarts.operators.joins import broadcast_if_small, join_null_safe
from lakemarts.plans.views import MartViews
from lakemarts.session import materialized
from lakemarts.sources import Tables
from lakemarts.sources.tables import loaded_since
from lakemarts.sources.warehouse import Warehouse

# ``mart_trip_demand_weather``, partitioned by day so each day can be overwritten independently.
TABLE = "restated_demand_weather"

_KEY = ("trip_date", "zone_id")
_METRIC_COLUMNS = ("trip_count", "total_revenue", "avg_temp_f", "weather_category")


def build_mart(
    warehouse: Warehouse, inputs: Tables, station: Station = CITY_STATION
) -> None:
    """Fully rebuild the mart from the raw tables and ``taxi_zones``."""
    warehouse.published(TABLE).replace(
        MartViews(inputs, station).mart_trip_demand_weather
    )


def restate_mart(
    warehouse: Warehouse,
    inputs: Tables,
    since: datetime,
    station: Station = CITY_STATION,
) -> DataFrame:
    """Apply the trips and readings loaded at or after ``since``, including late-arriving data.

    Affected dates are recomputed from all their raw rows, so reruns do not double count, and files
    for other dates are untouched. Returns each row affected by a new trip or reading, with its
    current metrics and its previous ones in ``old_`` columns (null if the row is new).
    """
    table = warehouse.published(TABLE)
    table.finish_commit()
    new_inputs = {
        name: loaded_since(inputs[name], since) for name in ("raw_trips", "raw_weather")
    }
    new_views = MartViews(new_inputs, station)
    trip_keys = materialized(new_views.zone_days.select(*_KEY))
    observation_date = day_start("observation_hour").alias("trip_date")
    weather_dates = materialized(
        new_views.stg_weather.select(observation_date).distinct()
    )
    dates = broadcast_if_small(
        trip_keys.select("trip_date").union(weather_dates).distinct()
    )

    old_metrics = (F.col(name).alias(f"old_{name}") for name in _METRIC_COLUMNS)
    before_df = materialized(
        table.read().join(dates, "trip_date").select(*_KEY, *old_metrics)
    )
    table.merge(
        _compute_mart_for_days(MartViews(inputs, station), dates), key=["trip_date"]
    )

    after_df = table.read().select(*_KEY, *_METRIC_COLUMNS)
    unchanged_weather_df = after_df.join(weather_dates, "trip_date", "left_anti")
    restated_df = after_df.join(weather_dates, "trip_date", "left_semi").unionByName(
        join_null_safe(unchanged_weather_df, trip_keys, _KEY, "left_semi")
    )
    return join_null_safe(restated_df, before_df, _KEY, "left")


def _compute_mart_for_days(views: MartViews, dates: DataFrame) -> DataFrame:
    join_condition = pickup_date(views.valid_trips) == F.to_date("trip_date")
    affected_trips = views.valid_trips.join(dates, join_condition, "left_semi")
    daily_revenue = trips.agg_daily_revenue_by_zone(affected_trips, views.zone_labels)
    return derived.mart_trip_demand_weather(daily_revenue, views.agg_daily_weather)
