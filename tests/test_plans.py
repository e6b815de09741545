"""Tests for the jobs that build and publish the marts."""

import pytest
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.analytics import loads
from lakemarts.plans import domains, refresh, trip_facts
from lakemarts.plans.dashboards import dashboard_panels, refresh_extracts
from lakemarts.queries import marts
from lakemarts.queries.catalog import sql_definitions
from lakemarts.schemas import SchemaMismatchError
from lakemarts.sources.inputs import InputTables
from lakemarts.sources.landing import landed_table
from lakemarts.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    parse_timestamp,
    make_df,
    raw_trips,
    raw_weather,
    make_weather_reading,
    run_sql,
    trip,
    collect_sorted_tuples,
    write_parquet,
)

SQL_DEFINITIONS = sql_definitions() | {"zones_without_empty_labels": """
        SELECT locationid AS zone_id, nullif(borough, '') AS borough, nullif(zone, '') AS zone,
               nullif(service_zone, '') AS service_zone
        FROM taxi_zones
    """}
NOW = parse_timestamp("2026-07-01 06:00")

# Maps each published table to the query that defines its expected contents.
TABLE_QUERIES = {
    "fct_trips": "trips_full_refresh",
    "dim_pickup_zones": "zones_without_empty_labels",
    "agg_daily_revenue_by_zone": "build_trip_marts",
    "fct_weather_hourly": "weather_hourly_fact",
    "dim_weather_stations": "weather_station_dim",
    "agg_daily_weather": "build_weather_marts",
    "mart_trip_demand_weather": "build_derived_marts",
    "mart_hourly_demand_vs_temperature": "hourly_demand_weather",
    "mart_trip_weather_detail": "trip_weather_detail",
}


def read_stored_fares(warehouse):
    return [
        fare for (fare,) in collect_sorted_tuples(warehouse["fct_trips"], "fare_amount")
    ]


def load_history(spark, *entries):
    columns = ("table_name", "load_time", "status")
    return make_df(
        spark, schemas.LOAD_HISTORY, [dict(zip(columns, entry)) for entry in entries]
    )


@pytest.fixture
def small_inputs(spark):
    return {
        "raw_trips": raw_trips(spark, trip()),
        "raw_weather": raw_weather(spark, make_weather_reading()),
        "taxi_zones": make_df(spark, schemas.TAXI_ZONES, [(1, "North", "Dock", "EWR")]),
        "load_history": load_history(
            spark, ("raw_trips", NOW, "Loaded"), ("raw_weather", NOW, "Loaded")
        ),
    }


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def data_dir(request, data_sets):
    """Return the path to the smallest sample or the edge-case dataset (has empty zone labels)."""
    return data_sets[request.param]


@pytest.fixture(scope="module")
def built(spark, data_dir):
    """Return a warehouse with all marts built twice to exercise idempotency."""
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        refresh.build_marts(warehouse, InputTables(spark, data_dir))
    return warehouse


def test_incremental_load_skips_late_arriving_trips_until_full_refresh(
    spark, warehouse
):
    initial_trip = trip("2026-01-05 10:00", fare_amount=1.0)
    new_trips = [
        trip("2026-01-05 09:00", fare_amount=2.0),
        trip("2026-01-05 10:00", fare_amount=3.0, vendorid=2),
        trip("2026-01-05 10:00:00.000001", fare_amount=4.0),
    ]
    for source_trips in (
        [],
        [initial_trip],
        [initial_trip, *new_trips],
        [initial_trip, *new_trips],
    ):
        trip_facts.load_new_trip_facts(warehouse, raw_trips(spark, *source_trips))
    assert read_stored_fares(warehouse) == [1.0, 4.0]
    trip_facts.rebuild_trip_facts(warehouse, raw_trips(spark, initial_trip, *new_trips))
    assert read_stored_fares(warehouse) == [1.0, 2.0, 3.0, 4.0]


@pytest.mark.parametrize(
    "update", [trip_facts.load_new_trip_facts, trip_facts.merge_trip_facts]
)
def test_fact_schema_change_requires_full_refresh(spark, warehouse, update):
    old_schema_df = make_df(
        spark,
        "pickup_datetime timestamp_ntz, cab string",
        [(parse_timestamp("2025-01-01"), "x")],
    )
    warehouse.publish(fct_trips=old_schema_df)
    with pytest.raises(SchemaMismatchError):
        update(warehouse, raw_trips(spark, trip()))
    assert_same_table(warehouse.published("fct_trips").read(), old_schema_df)
    trip_facts.rebuild_trip_facts(warehouse, raw_trips(spark, trip()))
    assert read_stored_fares(warehouse) == [10.0]


@pytest.mark.parametrize("table", TABLE_QUERIES)
def test_published_tables_match_sql_definitions(built, data_dir, table):
    expected = run_sql(SQL_DEFINITIONS[TABLE_QUERIES[table]], data_dir)
    assert_same_table(built[table], expected)


def test_extracts_match_panel_sql_definitions(built, data_dir):
    counts = collect_sorted_tuples(refresh_extracts(built))
    assert len(counts) == 23
    for panel, row_count in counts:
        expected = run_sql(SQL_DEFINITIONS[panel], data_dir)
        assert_same_table(built.extract(panel).read(), expected)
        assert row_count == expected.num_rows


def test_zone_dimension_converts_empty_labels_to_null(spark, warehouse, small_inputs):
    zones_df = make_df(spark, schemas.TAXI_ZONES, [(1, "", " ", None)])
    domains.build_trips(warehouse, small_inputs["raw_trips"], zones_df)
    assert collect_sorted_tuples(warehouse["dim_pickup_zones"]) == [
        (1, None, " ", None)
    ]
    assert collect_sorted_tuples(
        warehouse["agg_daily_revenue_by_zone"], "borough", "zone_name"
    ) == [("", " ")]


def test_cross_domain_extracts_match_derived_marts_after_domain_refresh(
    spark, warehouse, small_inputs
):
    inputs = small_inputs | {
        "raw_weather": raw_weather(spark, make_weather_reading(precipitation="T"))
    }
    refresh.build_marts(warehouse, inputs)
    cash_trips_df = raw_trips(spark, trip("2026-01-05 10:30", payment_type=2))
    domains.build_trips(warehouse, cash_trips_df, inputs["taxi_zones"])
    domains.build_weather(warehouse, raw_weather(spark, make_weather_reading()))
    panels = dashboard_panels(warehouse)
    assert collect_sorted_tuples(panels["trip_kpis"], "total_trips") == [(2,)]
    assert collect_sorted_tuples(panels["combined_kpis"], "total_trips") == [(1,)]
    assert collect_sorted_tuples(panels["payment_mix_by_weather"]) == [
        ("rainy", 100, 0)
    ]
    assert collect_sorted_tuples(panels["rain_effect_by_hour"]) == [(10, 1, None)]


def test_extract_counts_include_empty_panels(spark, data_sets):
    counts = dict(
        collect_sorted_tuples(marts.dashboard_extracts(spark, data_sets["empty"]))
    )
    assert (len(counts), counts["trip_kpis"], counts["rainy_days"]) == (23, 1, 0)


def test_derived_marts_require_both_domains(warehouse, small_inputs):
    domains.build_trips(
        warehouse, small_inputs["raw_trips"], small_inputs["taxi_zones"]
    )
    with pytest.raises(FileNotFoundError, match="weather"):
        domains.build_derived(warehouse)


@pytest.mark.parametrize(
    ("load_time", "status", "is_recent"),
    [
        ("2026-07-01 00:00", "Loaded", True),
        ("2026-07-01 06:00", "Loaded", True),
        ("2026-06-30 23:59:59.999999", "Loaded", False),
        ("2026-07-01 06:00:00.000001", "Loaded", False),
        ("2026-07-01 05:00", "Partially loaded", False),
    ],
)
def test_recent_loads_requires_successful_load_within_six_hours(
    spark, load_time, status, is_recent
):
    history_df = load_history(spark, ("raw_trips", parse_timestamp(load_time), status))
    expected = [("raw_trips", is_recent), ("raw_weather", False)]
    assert collect_sorted_tuples(loads.recent_loads(history_df, NOW)) == expected


def test_domain_without_recent_load_is_skipped(spark, warehouse, small_inputs):
    inputs = small_inputs | {
        "load_history": load_history(spark, ("raw_weather", NOW, "Loaded"))
    }
    outcomes = refresh.refresh_marts(warehouse, inputs, NOW)
    assert outcomes == {"trips": "skipped", "weather": "built", "derived": "skipped"}
    report_df = refresh.refresh_report(warehouse, outcomes)
    assert (
        collect_sorted_tuples(report_df, "status", "row_count")
        == [("built", 1)] * 3 + [("skipped", None)] * 6
    )


def test_domain_failure_blocks_only_derived_marts(warehouse, small_inputs):
    failing_df = small_inputs["raw_trips"].withColumn(
        "extra", F.raise_error("lost").cast("double")
    )
    outcomes = refresh.refresh_marts(
        warehouse, small_inputs | {"raw_trips": failing_df}, NOW
    )
    assert outcomes == {"trips": "failed", "weather": "built", "derived": "skipped"}

    report_df = refresh.refresh_report(
        warehouse, refresh.refresh_marts(warehouse, small_inputs, NOW)
    )
    assert collect_sorted_tuples(report_df, "status", "row_count") == [("built", 1)] * 9


def compute_daily_demand_with_sql(data_dir, staging_dir):
    """Ingest the landed files and compute the expected daily demand using the reference SQL."""
    ingest_queries = {
        "raw_trips": "ingest_trip_files",
        "raw_weather": "ingest_weather_files",
    }
    for table, query in ingest_queries.items():
        ingested_rows = run_sql(SQL_DEFINITIONS[query], data_dir).to_pylist()
        write_parquet(
            staging_dir / f"{table}.parquet",
            schemas.INPUT_SCHEMAS[table],
            ingested_rows,
        )
    return run_sql(SQL_DEFINITIONS["daily_demand_weather"], staging_dir)


def test_daily_demand_pipeline_matches_sql_end_to_end(spark, data_sets, tmp_path):
    expected = compute_daily_demand_with_sql(data_sets["sf0.01"], tmp_path)
    assert expected.num_rows > 0
    assert_same_table(marts.files_to_daily_demand(spark, data_sets["sf0.01"]), expected)


def test_daily_demand_pipeline_is_idempotent(spark, warehouse, data_sets, tmp_path):
    inputs = InputTables(spark, data_sets["awkward"])
    expected = compute_daily_demand_with_sql(data_sets["awkward"], tmp_path)
    landed_sources = [
        landed_table(inputs, name) for name in ("landed_trips", "landed_weather")
    ]
    history_snapshots = []
    for _ in range(2):
        daily_demand_df = refresh.run_daily_demand_pipeline(
            warehouse, *landed_sources, inputs["taxi_zones"]
        )
        assert_same_table(daily_demand_df, expected)
        history_snapshots.append(collect_sorted_tuples(warehouse["load_history"]))
    assert history_snapshots[0] == history_snapshots[1]
