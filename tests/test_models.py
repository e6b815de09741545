"""Tests for domain models and dashboard panels, using inputs small enough to verify by hand."""

import hashlib
from datetime import date

import pytest

from lakemarts import schemas
from lakemarts.analytics import daily_panels, hourly_panels
from lakemarts.models.weather import Station, latest_reading_order
from lakemarts.operators.counted import WEIGHT_COLUMN, count_rows
from lakemarts.plans.views import MartViews
from tests.support import (
    assert_same_table,
    parse_timestamp,
    make_df,
    raw_trips,
    raw_weather,
    make_weather_reading,
    trip,
    collect_sorted_tuples,
    values,
)

ZONES = [
    (1, "North", "Twin", "EWR"),
    (2, "North", "Twin", "Airports"),
    (3, "South", "Dock", "N/A"),
]


@pytest.fixture
def views(spark):
    def build_views(trips=(), readings=(), **options):
        inputs = {
            "raw_trips": raw_trips(spark, *trips),
            "raw_weather": raw_weather(spark, *readings),
            "taxi_zones": make_df(spark, schemas.TAXI_ZONES, ZONES),
        }
        return MartViews(inputs, **options)

    return build_views


@pytest.mark.parametrize("name", schemas.PUBLISHED_SCHEMAS)
def test_models_match_declared_schemas(views, name):
    assert (
        views()[name].schema.simpleString()
        == schemas.PUBLISHED_SCHEMAS[name].simpleString()
    )


def test_staging_drops_invalid_timestamps_and_keeps_duplicates(views):
    valid_trip = trip(vendorid=None)
    invalid_trips = [trip(minutes=0), trip(minutes=-1), trip(tpep_pickup_datetime=None)]
    key = f"-{valid_trip['tpep_pickup_datetime']}-{valid_trip['tpep_dropoff_datetime']}"
    staged_df = views([valid_trip, valid_trip, *invalid_trips]).stg_trips
    expected = (
        hashlib.md5(key.encode()).hexdigest(),
        parse_timestamp("2026-01-05 10:00"),
    )
    assert collect_sorted_tuples(staged_df, "trip_id", "pickup_datetime") == [
        expected,
        expected,
    ]


def test_zone_revenue_keeps_trips_with_unmatched_zones(views):
    trips = [trip(pulocationid=zone, total_amount=None) for zone in (3, 77, None, None)]
    revenue_df = views(trips).agg_daily_revenue_by_zone
    assert collect_sorted_tuples(
        revenue_df, "zone_id", "zone_name", "trip_count", "total_revenue"
    ) == [
        (3, "Dock", 1, None),
        (77, None, 1, None),
        (None, None, 2, None),
    ]


def test_readings_are_converted_to_us_units(views):
    metric_reading = make_weather_reading(
        temperature="0", wind_speed="10", precipitation="25.4", snow_depth="50.8"
    )
    excluded_readings = [
        make_weather_reading(station="OTHER"),
        make_weather_reading("2026-02-30T10:00:00"),
    ]
    staged_df = views(readings=[metric_reading, *excluded_readings]).stg_weather
    columns = ("temperature_f", "wind_speed_mph", "precipitation_in", "snow_depth_in")
    (measures,) = collect_sorted_tuples(staged_df, *columns)
    assert measures == pytest.approx((32.0, 22.3694, 1.0, 2.0))


def test_only_uppercase_t_is_parsed_as_trace_precipitation(views):
    readings = [
        make_weather_reading(precipitation=text) for text in ("T", "t", "0.12s")
    ]
    staged_df = views(readings=readings).stg_weather
    assert values(staged_df, "precipitation_in") == [0.001, None, None]


def test_station_is_configurable(views):
    readings = [
        make_weather_reading(),
        make_weather_reading(station="PIER", station_name="Pier"),
    ]
    stations_df = views(
        readings=readings, station=Station("PIER", city="Port")
    ).dim_weather_stations
    assert collect_sorted_tuples(stations_df) == [
        ("PIER", "Pier", None, None, None, None, "Port")
    ]


def test_daily_weather_breaks_ties_and_treats_null_precipitation_as_zero(views):
    sky_conditions = ["OVC", "CLR", "OVC", "CLR", None, None, None]
    readings = [
        make_weather_reading(sky_condition=sky, precipitation=None)
        for sky in sky_conditions
    ]
    daily_df = views(
        readings=[*readings, make_weather_reading("2026-01-06T00:00:00")]
    ).agg_daily_weather
    assert collect_sorted_tuples(
        daily_df, "dominant_sky_condition", "total_precip_in"
    ) == [("CLR", 0.0), (None, 0.0)]


def test_readings_rank_by_observation_time_then_load_time_then_value(views):
    readings = [
        make_weather_reading("2026-01-05T10:50:00", "2026-02-01", temperature="30"),
        make_weather_reading(temperature=None),
        make_weather_reading(temperature="10"),
        make_weather_reading(loaded="2026-01-07", temperature="0"),
    ]
    ranked_df = views(readings=readings).stg_weather.orderBy(
        *latest_reading_order("temperature_f")
    )
    assert values(ranked_df, "temperature_f") == [32.0, 50.0, None, 86.0]


def test_trip_mart_fans_out_per_reading_and_keeps_unmatched_trips(views):
    trips = [trip("2026-01-05 10:05"), trip("2026-01-11 23:00", fare_amount=0.0)]
    mart_df = views(
        trips, [make_weather_reading(), make_weather_reading(precipitation="T")]
    ).mart_trip_weather_detail
    assert collect_sorted_tuples(
        mart_df, "day_of_week", "pickup_hour", "tip_rate", "weather_category"
    ) == [
        (1, 10, 0.2, "mild"),
        (1, 10, 0.2, "rainy"),
        (7, 23, None, "mild"),
    ]


def test_weighted_trip_mart_matches_detail_mart_counts(spark, data_sets):
    edge_case_views = MartViews.over(spark, data_sets["awkward"])
    weighted_df = edge_case_views.counted_trip_weather
    detail_df = edge_case_views.mart_trip_weather_detail
    columns = [name for name in weighted_df.columns if name != WEIGHT_COLUMN]
    assert_same_table(
        *(
            df.groupBy(*columns).agg(count_rows(df).alias("n"))
            for df in (weighted_df, detail_df)
        )
    )


def test_daily_fare_is_a_mean_of_zone_means(views):
    trips = [trip(fare_amount=10.0)] * 3 + [trip(fare_amount=20.0, pulocationid=2)]
    assert values(
        daily_panels.daily_trip_summary(views(trips).zone_days), "avg_fare"
    ) == [15.0]


def test_top_zones_group_by_name_and_sort_nulls_last(views):
    revenue_df = views(
        [trip(pulocationid=zone) for zone in (1, 2, 3, 77)]
    ).agg_daily_revenue_by_zone
    assert values(daily_panels.top_pickup_zones(revenue_df), "zone_name") == [
        "Twin",
        "Dock",
        None,
    ]
    assert values(daily_panels.top_pickup_zones(revenue_df, count=1), "trip_count") == [
        2
    ]


def test_daily_precipitation_is_counted_once_per_zone(views):
    trips = [trip(pulocationid=zone) for zone in (1, 2, None)]
    mart_df = views(
        trips, [make_weather_reading(precipitation="1.27")]
    ).mart_trip_demand_weather
    (row,) = collect_sorted_tuples(
        daily_panels.daily_demand_weather(mart_df),
        "total_precip_in",
        "weather_category",
    )
    assert row == (pytest.approx(0.15), "mild")


def test_temperature_bands_floor_negative_values(views):
    temps_by_day = {"2026-01-05": "-18.1", "2026-01-06": None, "2026-01-07": "0"}
    trips = [trip(f"{day} 10:00") for day in temps_by_day]
    readings = [
        make_weather_reading(f"{day}T10:00:00", temperature=temp)
        for day, temp in temps_by_day.items()
    ]
    bands_df = daily_panels.trips_by_temperature_band(
        views(trips, readings).zone_day_weather
    )
    assert values(bands_df, "temp_range") == ["-5–0°F", "30–35°F", None]


def test_borough_without_dry_days_has_null_change_and_sorts_last(views):
    trips = [trip(), trip("2026-01-06 10:00", pulocationid=3)]
    readings = [
        make_weather_reading(precipitation="T"),
        make_weather_reading("2026-01-06T10:00:00"),
    ]
    mart_df = views(trips, readings).mart_trip_demand_weather
    panel_df = daily_panels.borough_weather_sensitivity(mart_df)
    assert panel_df.collect() == [
        ("South", 1.0, 0.0, -100.0),
        ("North", 0.0, 1.0, None),
    ]


def test_zero_fare_zone_day_counts_toward_average_tip_but_not_tip_rate(views):
    trips = [trip(), trip(pulocationid=2, fare_amount=0.0, tip_amount=4.0)]
    mart_df = views(trips, [make_weather_reading()]).zone_day_weather
    assert collect_sorted_tuples(daily_panels.tip_rate_by_weather(mart_df)) == [
        ("mild", 3.0, 0.2)
    ]


def test_precipitation_bucket_upper_bounds_are_inclusive(spark):
    rows = [(0.0, 1), (0.1, 2), (0.25, 3), (0.5, 4), (0.51, 5), (None, 7)]
    mart_df = make_df(spark, "precipitation_in double, trip_count bigint", rows)
    assert values(hourly_panels.demand_by_precip_bucket(mart_df), "avg_trips") == [
        1,
        2,
        3,
        4,
        6,
    ]


def test_drilldown_filters_by_date(views):
    hours = ["2026-01-05T23", "2026-01-06T00", "2026-01-07T10"]
    readings = [make_weather_reading(f"{hour}:10:00") for hour in hours]
    readings += [
        make_weather_reading(f"{hour}:20:00", precipitation="T") for hour in hours[:2]
    ]
    mart_df = views(
        [trip(f"{hour}:00") for hour in hours], readings
    ).mart_hourly_demand_vs_temperature
    expected = [(date(2026, 1, 5), 23, 4, 0.001), (date(2026, 1, 6), 0, 4, 0.001)]
    assert collect_sorted_tuples(hourly_panels.rainy_day_drilldown(mart_df)) == expected
    assert (
        collect_sorted_tuples(
            hourly_panels.rainy_day_drilldown(mart_df, date(2026, 1, 5))
        )
        == expected[:1]
    )
    assert (
        collect_sorted_tuples(
            hourly_panels.rainy_day_drilldown(mart_df, date(2026, 1, 6))
        )
        == expected[1:]
    )
    assert (
        collect_sorted_tuples(
            hourly_panels.rainy_day_drilldown(mart_df, date(2026, 1, 7))
        )
        == []
    )
