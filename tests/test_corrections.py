"""Tests for jobs that handle late-arriving, corrected and invalid trips, using synthetic rows."""

import hashlib
from datetime import date

import pytest

from lakemarts import schemas
from lakemarts.analytics.reconciliation import reconcile_days
from lakemarts.analytics.yearly import year_over_year_demand
from lakemarts.functions.keys import NULL_MARKER
from lakemarts.models.derived import mart_hourly_demand_vs_temperature
from lakemarts.models.trips import agg_daily_revenue_by_zone
from lakemarts.plans import checked_trips, refresh, restatement, trip_versions
from lakemarts.quality.report import Check
from lakemarts.queries.marts import stage_trips
from lakemarts.settings import BROADCAST_LIMIT_BYTES, overridden
from lakemarts.sources.inputs import InputTables
from tests.support import (
    assert_same_table,
    parse_timestamp,
    make_df,
    raw_trips,
    raw_weather,
    make_weather_reading,
    trip,
    collect_sorted_tuples,
    write_parquet,
)


@pytest.fixture
def zones(spark):
    return make_df(spark, schemas.TAXI_ZONES, [(1, "North", "Dock", "EWR")])


@pytest.fixture
def inputs(spark, zones):
    return lambda trips, readings: {
        "raw_trips": raw_trips(spark, *trips),
        "raw_weather": raw_weather(spark, *readings),
        "taxi_zones": zones,
    }


def test_staging_hashes_null_vendor_with_default_or_custom_marker(spark, tmp_path):
    row = trip(vendorid=None)
    write_parquet(tmp_path / "raw_trips.parquet", schemas.RAW_TRIPS, [row])
    key_suffix = f"-{row['tpep_pickup_datetime']}-{row['tpep_dropoff_datetime']}"
    for options, key in [
        ({}, NULL_MARKER + key_suffix),
        ({"null_text": ""}, key_suffix),
    ]:
        staged_df = stage_trips(spark, tmp_path, **options)
        assert collect_sorted_tuples(staged_df, "trip_id") == [
            (hashlib.md5(key.encode()).hexdigest(),)
        ]


def test_invalid_rows_and_failed_checks_do_not_overwrite_valid_trips(
    spark, warehouse, zones
):
    raw_trips_df = raw_trips(
        spark, trip(), trip(), trip(loaded="2026-01-07", fare_amount=-1.0)
    )
    expected = [
        (date(2026, 1, 6), "published", 1, 12.0),
        (date(2026, 1, 6), "superseded", 1, 12.0),
        (date(2026, 1, 7), "negative_fare", 1, 12.0),
    ]
    checked_trips.publish_checked_trips(warehouse, raw_trips_df, zones)
    assert (
        collect_sorted_tuples(checked_trips.outcomes_by_load_day(warehouse)) == expected
    )

    strict_checks = [Check("fct_trips", "not_null", "passenger_count")]
    replacement_df = raw_trips(spark, trip(total_amount=99.0))
    report_df = checked_trips.publish_checked_trips(
        warehouse, replacement_df, zones, strict_checks
    )
    assert collect_sorted_tuples(report_df, "status") == [("fail",)]
    assert (
        collect_sorted_tuples(checked_trips.outcomes_by_load_day(warehouse)) == expected
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_unpublished_rows_are_quarantined_with_all_columns(
    spark, warehouse, zones, partitions
):
    trip_with_nulls = trip(
        vendorid=None, pulocationid=None, payment_type=None, fare_amount=None
    )
    corrected_trip = trip(loaded="2026-01-07", total_amount=11.0)
    null_times_trip = trip(tpep_pickup_datetime=None, tpep_dropoff_datetime=None)
    rejected_by_outcome = {
        "superseded": [
            trip_with_nulls,
            trip_with_nulls,
            corrected_trip,
            trip(),
            corrected_trip | {"total_amount": 3.0},
        ],
        "bad_times": [null_times_trip, null_times_trip, trip(minutes=0)],
        "null_total": [trip(loaded="2026-01-08", total_amount=None)],
        "bad_payment_type": [trip(vendorid=2, payment_type=0)],
        "unknown_zone": [
            trip(loaded="2026-01-09", pulocationid=9, cbd_congestion_fee=0.75)
        ],
    }
    expected = [
        row | {"outcome": outcome}
        for outcome, rows in rejected_by_outcome.items()
        for row in rows
    ]
    raw_trips_df = raw_trips(
        spark, trip_with_nulls, corrected_trip, *expected
    ).repartition(partitions)
    checked_trips.publish_checked_trips(warehouse, raw_trips_df, zones)
    assert collect_sorted_tuples(
        warehouse["fct_trips"], "vendor_id", "total_amount"
    ) == [(1, 11.0), (None, 12.0)]
    quarantine_schema = f"{schemas.RAW_TRIPS.toDDL()}, outcome string"
    assert_same_table(
        warehouse[checked_trips.QUARANTINE], make_df(spark, quarantine_schema, expected)
    )

    checked_trips.publish_checked_trips(warehouse, raw_trips(spark), zones)
    assert collect_sorted_tuples(checked_trips.outcomes_by_load_day(warehouse)) == []


def test_restatement_preserves_unaffected_partitions_and_is_idempotent(
    warehouse, inputs
):
    trips = [trip("2026-01-04 10:00"), trip(), trip("2026-01-03 10:00")]
    readings = [make_weather_reading("2026-01-04T10:00:00"), make_weather_reading()]
    restatement.build_mart(warehouse, inputs(trips, readings))
    unaffected_files = {
        file for file in warehouse[restatement.TABLE].inputFiles() if "01-04" in file
    }

    late_reading = make_weather_reading("2026-01-03T10:00:00", "2026-02-01")
    updated_inputs = inputs(
        [*trips, trip(loaded="2026-02-01")], [*readings, late_reading]
    )
    for old_counts in [(None, 1), (1, 2)]:
        report_df = restatement.restate_mart(
            warehouse, updated_inputs, parse_timestamp("2026-02-01")
        )
        assert collect_sorted_tuples(
            report_df, "trip_date", "trip_count", "old_trip_count"
        ) == [
            (parse_timestamp("2026-01-03"), 1, old_counts[0]),
            (parse_timestamp("2026-01-05"), 2, old_counts[1]),
        ]
    assert unaffected_files and unaffected_files < set(
        warehouse[restatement.TABLE].inputFiles()
    )


def test_versioning_ignores_float_noise_and_reruns_but_records_reverted_values(
    spark, warehouse
):
    tips_by_load_date = {
        "2026-01-06": 2.0,
        "2026-01-07": 2.0001,
        "2026-01-08": None,
        "2026-01-09": 2.0,
    }
    rows = [
        trip(vendorid=None, loaded=day, tip_amount=tip)
        for day, tip in tips_by_load_date.items()
    ]
    for row_count in (3, 4, 4):
        trip_versions.record_trip_versions(
            warehouse, raw_trips(spark, *rows[:row_count])
        )
    history_df = warehouse[trip_versions.TABLE]
    assert collect_sorted_tuples(
        history_df, "version", "tip_amount", "valid_from", "valid_to"
    ) == [
        (1, 2.0, parse_timestamp("2026-01-06"), parse_timestamp("2026-01-08")),
        (2, None, parse_timestamp("2026-01-08"), parse_timestamp("2026-01-09")),
        (3, 2.0, parse_timestamp("2026-01-09"), None),
    ]


@pytest.mark.parametrize("broadcast_limit", [1, BROADCAST_LIMIT_BYTES.default])
def test_records_versions_for_edge_case_late_and_new_trips(
    spark, warehouse, broadcast_limit
):
    null_vendor_trip = trip(vendorid=None, tip_amount=None)
    pre_epoch_trip = trip("1969-12-31 23:55", vendorid=2)
    first_batch = [
        null_vendor_trip,
        null_vendor_trip,
        pre_epoch_trip,
        trip(vendorid=3),
        trip(tpep_pickup_datetime=None),
    ]
    redelivered_trips = [
        null_vendor_trip | {"tip_amount": 1.0},
        pre_epoch_trip | {"tip_amount": None},
        trip(vendorid=3),
    ]
    new_trips = [trip(vendorid=4), trip("2026-01-20 10:00", vendorid=5)]
    second_batch = [
        row | {"_load_timestamp": parse_timestamp("2026-01-21")}
        for row in (redelivered_trips + new_trips) * 2
    ]
    with overridden(spark, {BROADCAST_LIMIT_BYTES.key: broadcast_limit}):
        for rows in ([], first_batch, first_batch + second_batch):
            trip_versions.record_trip_versions(warehouse, raw_trips(spark, *rows))
        files_before_rerun = set(warehouse[trip_versions.TABLE].inputFiles())
        for rows in (first_batch + second_batch, []):
            trip_versions.record_trip_versions(warehouse, raw_trips(spark, *rows))
    history_df = warehouse[trip_versions.TABLE]
    assert set(history_df.inputFiles()) == files_before_rerun
    assert collect_sorted_tuples(
        history_df, "vendorid", "version", "tip_amount", "valid_to"
    ) == [
        (2, 1, 2.0, parse_timestamp("2026-01-21")),
        (2, 2, None, None),
        (3, 1, 2.0, None),
        (4, 1, 2.0, None),
        (5, 1, 2.0, None),
        (None, 1, None, parse_timestamp("2026-01-21")),
        (None, 2, 1.0, None),
    ]


def test_reconciles_single_day_across_tables(spark, warehouse, inputs):
    trips = [trip(), trip("2026-01-05 12:00"), trip("2026-01-04 10:00")]
    refresh.build_marts(warehouse, inputs(trips, [make_weather_reading()] * 3))
    reconciliation_df = reconcile_days(
        spark, warehouse.published_folder.uri, date(2026, 1, 5)
    )
    assert collect_sorted_tuples(reconciliation_df) == [
        (date(2026, 1, 5), 2, 2, 2, 3, 4, 24.0, 48.0)
    ]


def test_shared_scan_aggregates_match_direct_trip_aggregation(warehouse, inputs):
    null_measures = dict.fromkeys(
        ["fare_amount", "tip_amount", "trip_distance", "total_amount"]
    )
    trips = [
        *(
            trip(),
            trip(),
            trip(fare_amount=40.0),
            trip(**null_measures),
            trip(pulocationid=None),
        ),
        trip("2026-01-05 11:00", pulocationid=9, **null_measures),
        trip("1969-12-31 23:59", fare_amount=float("nan")),
        trip(tpep_pickup_datetime=None),
    ]
    hours = ["2026-01-05T10", "2026-01-05T10", "2026-01-05T11", "1969-12-31T23"]
    tables = inputs(trips, [make_weather_reading(f"{hour}:00:00") for hour in hours])
    refresh.build_marts(warehouse, tables)
    trips_df = warehouse["fct_trips"]
    weather_df = warehouse["fct_weather_hourly"]
    pickup_zones_df = warehouse["dim_pickup_zones"]
    expected = {
        "agg_daily_revenue_by_zone": agg_daily_revenue_by_zone(
            trips_df, pickup_zones_df
        ),
        "mart_hourly_demand_vs_temperature": mart_hourly_demand_vs_temperature(
            trips_df, weather_df
        ),
    }
    for table_name, expected_df in expected.items():
        assert warehouse[table_name].count() == 4
        assert_same_table(warehouse[table_name], expected_df)


def test_year_over_year_demand_discovers_new_archive_tables(spark, tmp_path):
    archive = InputTables(spark, tmp_path)
    write_parquet(tmp_path / "Trips_2026.parquet", schemas.RAW_TRIPS, [trip()] * 3)
    write_parquet(tmp_path / "trips_draft.parquet", schemas.RAW_TRIPS, [trip()])

    def collect_yoy_demand():
        monthly_df = year_over_year_demand(archive, exclude_pattern="%draft")
        return collect_sorted_tuples(
            monthly_df, "source_tables", "trip_count", "prior_trips", "change_pct"
        )

    assert collect_yoy_demand() == [("trips_2026", 3, None, None)]
    legacy_trip = trip(
        tpep_pickup_datetime=parse_timestamp("2025-01-31"),
        tpep_dropoff_datetime=parse_timestamp("2025-02-01"),
    )
    write_parquet(
        tmp_path / "old_trips.parquet", schemas.LEGACY_TRIP_FIELDS, [legacy_trip] * 2
    )
    assert collect_yoy_demand() == [
        ("old_trips", 2, None, None),
        ("trips_2026", 3, 2, 50.0),
    ]
