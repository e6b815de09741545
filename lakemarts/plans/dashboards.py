"""Precompute extracts so that opening a dashboard does not trigger a Spark job."""

from functools import partial

from pyspark.sql import DataFrame

from lakemarts.analytics import daily_panels, hourly_panels
from lakemarts.operators.unions import row_counts
from lakemarts.session import run_concurrently
from lakemarts.sources import Tables
from lakemarts.sources.warehouse import Warehouse


def dashboard_panels(marts: Tables) -> dict[str, DataFrame]:
    """Return a DataFrame per panel. Combined trip/weather panels read only cross-domain marts."""
    daily_revenue = marts["agg_daily_revenue_by_zone"]
    daily_weather = marts["agg_daily_weather"]
    daily_mart = marts["mart_trip_demand_weather"]
    hourly_mart = marts["mart_hourly_demand_vs_temperature"]
    trip_mart = marts["mart_trip_weather_detail"]
    return {
        "payment_mix_by_weather": hourly_panels.payment_mix_by_weather(trip_mart),
        "daily_trip_summary": daily_panels.daily_trip_summary(daily_revenue),
        "trip_kpis": daily_panels.trip_kpis(daily_revenue),
        "top_pickup_zones": daily_panels.top_pickup_zones(daily_revenue),
        "daily_weather_series": daily_panels.daily_weather_series(daily_weather),
        "weather_kpis": daily_panels.weather_kpis(daily_weather),
        "daily_demand_weather": daily_panels.daily_demand_weather(daily_mart),
        "combined_kpis": daily_panels.combined_kpis(daily_mart),
        "trips_by_weather_category": daily_panels.trips_by_weather_category(daily_mart),
        "trips_by_temperature_band": daily_panels.trips_by_temperature_band(daily_mart),
        "rainy_vs_dry_days": daily_panels.rainy_vs_dry_days(daily_mart),
        "wind_chill_demand": daily_panels.wind_chill_demand(daily_mart),
        "borough_weather_sensitivity": daily_panels.borough_weather_sensitivity(
            daily_mart
        ),
        "service_zone_sensitivity": daily_panels.service_zone_sensitivity(daily_mart),
        "tip_rate_by_weather": daily_panels.tip_rate_by_weather(daily_mart),
        "duration_fare_by_weather": daily_panels.duration_fare_by_weather(daily_mart),
        "hourly_demand_series": hourly_panels.hourly_demand_series(hourly_mart),
        "demand_by_hour": hourly_panels.demand_by_hour(hourly_mart),
        "demand_heatmap": hourly_panels.demand_heatmap(hourly_mart),
        "demand_by_precip_bucket": hourly_panels.demand_by_precip_bucket(hourly_mart),
        "rain_effect_by_hour": hourly_panels.rain_effect_by_hour(
            hourly_mart, daily_mart
        ),
        "rainy_days": hourly_panels.rainy_days(hourly_mart),
        "rainy_day_drilldown": hourly_panels.rainy_day_drilldown(hourly_mart),
    }


def refresh_extracts(warehouse: Warehouse) -> DataFrame:
    """Overwrite each panel's extract from the published marts and return the row counts."""
    panels = dashboard_panels(warehouse)

    def write_extract(panel: str) -> DataFrame:
        extract = warehouse.extract(panel)
        extract.replace(panels[panel])
        return extract.read()

    extract_dfs = run_concurrently(*(partial(write_extract, panel) for panel in panels))
    return row_counts(warehouse.spark, dict(zip(panels, extract_dfs)), "panel")
