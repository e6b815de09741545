"""Test queries against hand-calculated results for six synthetic trips and five readings."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.queries.catalog import all_queries
from tests.support import (
    parse_timestamp,
    to_epoch_micros,
    make_weather_reading,
    trip,
    collect_sorted_tuples,
    write_parquet,
)

QUERIES = all_queries()

ZONES = [
    (1, "N", "Dock", "EWR"),
    (2, "N", "Park", "Yellow Zone"),
    (3, "S", "Field", "Airports"),
]
TRIPS = [
    trip("2026-01-05 10:00", 10, "2026-01-06"),
    trip("2026-01-05 10:00", 10, "2026-03-05", tip_amount=5.0, total_amount=15.0),
    trip(
        "2026-01-05 10:30",
        40,
        "2026-01-06",
        pulocationid=2,
        fare_amount=30.0,
        total_amount=30.0,
    ),
    trip(
        "2026-01-06 08:00",
        5,
        "2026-01-07",
        pulocationid=3,
        fare_amount=6.0,
        total_amount=7.0,
    ),
    trip("2026-01-12 10:00", 2000, "2026-03-05", pulocationid=2, total_amount=100.0),
    trip("2025-12-31 23:00", 0.5, "2026-06-01", total_amount=None),
]
READINGS = [
    # Monday: 50 and 68 °F with 0.2 inches of precipitation, but the hour's last reading is dry.
    make_weather_reading(
        "2026-01-05T10:51:00", temperature="10", precipitation="5.08", wind_speed="10"
    ),
    make_weather_reading("2026-01-05T10:55:00", temperature="20", wind_speed="calm"),
    # Tuesday: 23 °F with trace precipitation.
    make_weather_reading(
        "2026-01-06T08:51:00", temperature="-5", precipitation="T", wind_speed="20"
    ),
    # 86 °F on the next Monday, and 32 °F on a day without trips.
    make_weather_reading("2026-01-12T10:51:00", temperature="30"),
    make_weather_reading("2026-01-14T00:51:00", temperature="0"),
]
LOAD_HISTORY_ROWS = [
    ("raw_trips", "2026-01-02", "2026-06-24 10:00:00", "Loaded"),
    ("raw_trips", "2026-06-23", "2026-06-24 09:59:59", "Loaded"),
    ("raw_trips", "2026-06-30", "2026-07-01 10:00:01", "Loaded"),
    ("raw_weather", "2026-06-30", "2026-06-30 12:00:00", "Partially loaded"),
]
RESENT_TRIP_KEY = (
    1,
    to_epoch_micros("2026-01-05 10:00"),
    to_epoch_micros("2026-01-05 10:10"),
    1,
)
NEW_YEARS_EVE = date(2025, 12, 31)
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
NEXT_MONDAY = date(2026, 1, 12)

EXPECTED = {
    "late_trip_audit": [(NEW_YEARS_EVE, 1, 1, None), (MONDAY, 3, 1, 15)],
    "deduplicated_weather_revenue": [
        (NEW_YEARS_EVE, "mild", 1, None),
        (MONDAY, "mild", 2, 45),
        (TUESDAY, "rainy", 1, 7),
        (NEXT_MONDAY, "hot", 1, 100),
    ],
    "check_resent_trips_equal": [
        ("a_minus_b", *RESENT_TRIP_KEY, 2, 12),
        ("b_minus_a", *RESENT_TRIP_KEY, 5, 15),
    ],
    "last_load_status": [("trips", parse_timestamp("2026-01-02")), ("weather", None)],
    "weather_kpis": [((59 + 23 + 86 + 32) / 4, 0.201, 15 * 2.23694)],
    "combined_kpis": [(5, 164, (59 + 23 + 86) / 3, 2 * 0.2 + 0.001)],
    "rainy_vs_dry_days": [("Dry", 1, 1), ("Rainy", 2, 2)],
    "demand_heatmap": [(8, 2, "Tue", 1), (10, 1, "Mon", (3 + 3 + 1) / 3)],
    "service_zone_sensitivity": [("hot", 0, 1, 0), ("rainy", 2, 1, 0)],
    "duration_fare_by_weather": [
        ("freezing", 5, 6),
        ("hot", 2000, 10),
        ("rainy", 25, 20),
    ],
    "trips_by_weather_category": [("freezing", 1), ("hot", 1), ("rainy", 3)],
}


def write_inputs(input_dir, trips=TRIPS, readings=READINGS):
    columns = ("table_name", "file_last_modified", "load_time", "status")
    loads = [
        dict(
            zip(
                columns,
                (
                    table,
                    parse_timestamp(last_modified),
                    parse_timestamp(load_time),
                    status,
                ),
            )
        )
        for table, last_modified, load_time, status in LOAD_HISTORY_ROWS
    ]
    tables = dict(
        raw_trips=trips, raw_weather=readings, taxi_zones=ZONES, load_history=loads
    )
    for name, rows in tables.items():
        write_parquet(input_dir / f"{name}.parquet", schemas.INPUT_SCHEMAS[name], rows)
    return str(input_dir)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = write_inputs(tmp_path_factory.mktemp("worked"))
    return lambda name: QUERIES[name](spark, input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    def round_floats(rows):
        return [
            [round(x, 9) if isinstance(x, float) else x for x in row] for row in rows
        ]

    assert round_floats(collect_sorted_tuples(run(name))) == round_floats(
        EXPECTED[name]
    )


def test_calendar_includes_every_zone_and_day(run):
    rows = collect_sorted_tuples(run("zone_day_calendar"))
    expected_nonzero_rows = [
        (MONDAY, 1, 2),
        (MONDAY, 2, 1),
        (TUESDAY, 3, 1),
        (NEXT_MONDAY, 2, 1),
    ]
    assert (len(rows), [row for row in rows if row[2]]) == (
        181 * 3,
        expected_nonzero_rows,
    )


def test_cumulative_trips_by_duration(run):
    expected_counts = [5] * 5 + [4] * 5 + [2] * 30 + [1] * 1400
    assert collect_sorted_tuples(run("trips_lasting_at_least")) == list(
        enumerate(expected_counts, 1)
    )


def test_hours_without_weather_includes_trips_outside_reading_time_range(run):
    rows = collect_sorted_tuples(run("hours_without_weather"))
    # The readings span 207 hours, four of which have a reading.
    assert (len(rows), [row for row in rows if row[1]]) == (
        203 + 1,
        [(parse_timestamp("2025-12-31 23:00"), 1)],
    )


@pytest.mark.parametrize(
    "readings", [[], [make_weather_reading("2025-03-09T02:30:00")]]
)
def test_hours_without_weather_counts_all_trips_when_no_readings_match(
    spark, tmp_path, readings
):
    rows = collect_sorted_tuples(
        QUERIES["hours_without_weather"](spark, write_inputs(tmp_path, TRIPS, readings))
    )
    assert [count for _, count in rows] == [1, 3, 1, 1]


def test_late_trip_audit_equals_full_refresh_minus_incremental_load(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, [*TRIPS, trip("2081-01-01", loaded="2026-02-01")]
    )
    full_refresh_df, incremental_df, audit_df = (
        QUERIES[name](spark, input_dir)
        for name in ("trips_full_refresh", "trips_incremental_load", "late_trip_audit")
    )
    missed_by_day = full_refresh_df.exceptAll(incremental_df).groupBy(
        F.to_date("pickup_datetime")
    )
    missed_totals = collect_sorted_tuples(
        missed_by_day.agg(F.count("*"), F.sum("total_amount"))
    )
    assert missed_totals == [
        (NEW_YEARS_EVE, 1, None),
        (MONDAY, 1, 15),
        (NEXT_MONDAY, 1, 100),
    ]
    assert collect_sorted_tuples(audit_df.drop("all_trips")) == missed_totals
