"""Expose the marts as lazy views over the raw tables, for querying without publishing them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lakemarts.models import derived, trips, weather
from lakemarts.session import materialized, run_concurrently
from lakemarts.sources import Tables
from lakemarts.sources.inputs import InputTables


class MartViews:
    """Lazy views of every model, accessible by table name as attributes or via ``views[name]``.

    Spark optimizes a view and its downstream query as one plan, so unused columns are pruned.
    """

    def __init__(
        self, inputs: Tables, station: weather.Station = weather.CITY_STATION
    ) -> None:
        self.inputs = inputs
        self.station = station

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "MartViews":
        """Create views over a directory of input tables."""
        return cls(InputTables(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        is_view = isinstance(getattr(MartViews, name, None), cached_property)
        return getattr(self, name) if is_view else self.inputs[name]

    def sharing(self, *names: str) -> "MartViews":
        """Return a copy with the named views eagerly materialized, for jobs that reuse them."""
        views = [self[name] for name in names]
        dfs = run_concurrently(
            *(lambda view=view: materialized(view) for view in views)
        )
        shared_views = MartViews(self.inputs, self.station)
        vars(shared_views).update(zip(names, dfs))
        return shared_views

    @cached_property
    def valid_trips(self) -> DataFrame:
        """Valid trips with both raw and staging columns."""
        return trips.with_staging_columns(self.inputs["raw_trips"])

    @cached_property
    def stg_trips(self) -> DataFrame:
        return trips.stg_trips(self.inputs["raw_trips"])

    @cached_property
    def fct_trips(self) -> DataFrame:
        return trips.fct_trips(self.inputs["raw_trips"])

    @cached_property
    def zone_labels(self) -> DataFrame:
        """``dim_pickup_zones`` with empty labels left unchanged."""
        return trips.zone_labels(self.inputs["taxi_zones"])

    @cached_property
    def dim_pickup_zones(self) -> DataFrame:
        return trips.dim_pickup_zones(self.inputs["taxi_zones"])

    @cached_property
    def zone_days(self) -> DataFrame:
        """``agg_daily_revenue_by_zone`` without zone labels, which avoids the lookup join."""
        return trips.zone_day_totals(self.valid_trips)

    @cached_property
    def agg_daily_revenue_by_zone(self) -> DataFrame:
        return trips.with_zone_labels(self.zone_days, self.zone_labels)

    @cached_property
    def stg_weather(self) -> DataFrame:
        return weather.stg_weather(self.inputs["raw_weather"], self.station)

    @cached_property
    def all_readings(self) -> DataFrame:
        return weather.all_readings(self.inputs["raw_weather"])

    @cached_property
    def fct_weather_hourly(self) -> DataFrame:
        return weather.fct_weather_hourly(self.stg_weather)

    @cached_property
    def dim_weather_stations(self) -> DataFrame:
        return weather.dim_weather_stations(self.fct_weather_hourly, self.station)

    @cached_property
    def agg_daily_weather(self) -> DataFrame:
        return weather.agg_daily_weather(self.fct_weather_hourly)

    @cached_property
    def zone_day_weather(self) -> DataFrame:
        """``mart_trip_demand_weather`` without zone labels, which avoids the lookup join."""
        return derived.mart_trip_demand_weather(self.zone_days, self.agg_daily_weather)

    @cached_property
    def mart_trip_demand_weather(self) -> DataFrame:
        return derived.mart_trip_demand_weather(
            self.agg_daily_revenue_by_zone, self.agg_daily_weather
        )

    @cached_property
    def mart_hourly_demand_vs_temperature(self) -> DataFrame:
        return derived.mart_hourly_demand_vs_temperature(
            self.valid_trips, self.fct_weather_hourly
        )

    @cached_property
    def mart_trip_weather_detail(self) -> DataFrame:
        return derived.mart_trip_weather_detail(
            self.valid_trips, self.fct_weather_hourly
        )

    @cached_property
    def counted_trip_weather(self) -> DataFrame:
        """``mart_trip_weather_detail`` for counting, without the trip-to-reading join fan-out."""
        return derived.counted_trip_weather(self.valid_trips, self.fct_weather_hourly)
