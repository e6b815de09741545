"""End-to-end CLI tests, from file ingestion to validated marts and extracts."""

import pytest

from lakemarts import schemas
from lakemarts.cli import main
from lakemarts.sources.warehouse import Warehouse
from lakemarts.streaming import live
from tests.support import (
    parse_timestamp,
    make_weather_reading,
    trip,
    collect_sorted_tuples,
    make_weather_line,
    write_parquet,
)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return a directory with a warehouse loaded and built from source files using only the CLI."""
    base_dir = tmp_path_factory.mktemp("site")
    write_parquet(
        base_dir / "trips" / "a.parquet",
        schemas.TRIP_FIELDS,
        [trip(), trip(vendorid=2)],
    )
    line = make_weather_line(
        station="USW00014732", date="2026-01-05T10:51:00", temperature="-5"
    )
    (base_dir / "weather").mkdir()
    (base_dir / "weather" / "a.psv").write_text(f"header\n{line}\n")
    (base_dir / "zones.csv").write_text(
        "locationid,borough,zone,service_zone\n1,North,Dock,EWR\n"
    )

    assert run_cli(base_dir, "load-trips", base_dir / "trips") == 0
    assert run_cli(base_dir, "load-weather", base_dir / "weather") == 0
    assert run_cli(base_dir, "load-zones", base_dir / "zones.csv") == 0
    assert run_cli(base_dir, "scheduled-run") == 0
    return base_dir


@pytest.fixture
def stored(spark, site):
    return Warehouse(spark, str(site / "warehouse"))


def run_cli(base_dir, *arguments):
    return main([*map(str, arguments), "--warehouse", str(base_dir / "warehouse")])


def test_ingested_data_appears_in_dashboard_extract(site, stored):
    assert run_cli(site, "extracts") == 0
    assert collect_sorted_tuples(stored.extract("daily_demand_weather").read()) == [
        (parse_timestamp("2026-01-05"), 2, 24.0, 23.0, 0.0, "freezing")
    ]


def test_load_weather_accepts_custom_field_count(spark, tmp_path):
    lines = [
        "header",
        make_weather_line(234, station="wide"),
        make_weather_line(200, station="usual"),
    ]
    (tmp_path / "a [1].psv").write_text("\n".join(lines))
    assert (
        run_cli(tmp_path, "load-weather", tmp_path / "a [1].psv", "--fields", 234) == 0
    )
    raw_weather_df = Warehouse(spark, str(tmp_path / "warehouse"))["raw_weather"]
    assert collect_sorted_tuples(raw_weather_df, "station") == [("wide",)]


def test_quality_checks_set_exit_code(site, capsys):
    assert run_cli(site, "check", "trips", "weather", "derived", "plausibility") == 0
    custom_suite_path = site / "own.toml"
    custom_suite_path.write_text(
        '[[check]]\ntable = "fct_trips"\nrule = "unique"\ncolumn = "fare_amount"\n'
    )
    capsys.readouterr()
    assert run_cli(site, "check", custom_suite_path) == 1
    assert "fare_amount" in capsys.readouterr().out


def test_unknown_suite_raises_usage_error(site, capsys):
    with pytest.raises(SystemExit):
        run_cli(site, "check", "trip")
    assert "cannot read checks from trip" in capsys.readouterr().err


def test_stale_tables_set_exit_code(site):
    assert run_cli(site, "freshness") == 0
    assert run_cli(site, "freshness", "--now", "2200-01-01") == 1


@pytest.mark.parametrize("table", live.TABLES)
def test_stream_populates_live_tables_from_loaded_tables(site, stored, table):
    assert run_cli(site, "stream", table) == 0
    assert stored[table].count() == (2 if table == live.TRIP_WEATHER else 1)


def test_full_refresh_writes_plain_parquet(spark, site):
    assert run_cli(site, "build", "trips", "--full-refresh") == 0
    trips_df = spark.read.parquet(str(site / "warehouse" / "published" / "fct_trips"))
    assert (
        collect_sorted_tuples(trips_df, "trip_date")
        == [(parse_timestamp("2026-01-05").date(),)] * 2
    )


def test_merge_trips_is_idempotent(site, stored):
    rows_before = collect_sorted_tuples(stored["fct_trips"])
    assert run_cli(site, "merge-trips", "--loaded-since", "2000-01-01") == 0
    assert collect_sorted_tuples(stored["fct_trips"]) == rows_before


def test_export_writes_selected_chunk_as_csv(site):
    options = [
        "--to",
        site / "out",
        "--order-by",
        "vendorid",
        "--format",
        "csv",
        "--only",
        2,
    ]
    assert run_cli(site, "export", "raw_trips", *options) == 0
    (csv_path,) = (site / "out").glob("chunk=2/*.csv")
    assert csv_path.read_text().startswith("file_name,row_no,vendorid,")


def test_query_writes_result_as_parquet(spark, data_sets, tmp_path):
    output_dir = str(tmp_path / "zones")
    options = ["--inputs", data_sets["sf0.001"], "--to", output_dir]
    assert main(["query", "top_pickup_zones", *options]) == 0
    assert spark.read.parquet(output_dir).count() == 10


def test_query_reads_loaded_warehouse_tables(spark, site, tmp_path):
    output_dir = str(tmp_path / "kpis")
    options = ["--inputs", str(site / "warehouse" / "loaded"), "--to", output_dir]
    assert main(["query", "trip_kpis", *options]) == 0
    assert collect_sorted_tuples(spark.read.parquet(output_dir)) == [(2, 24.0, 10.0)]


def run_cli_query(spark, input_dir, output_dir, *arguments):
    assert (
        main(["query", *arguments, "--inputs", str(input_dir), "--to", str(output_dir)])
        == 0
    )
    return collect_sorted_tuples(spark.read.parquet(str(output_dir)))


def test_query_uses_current_time_unless_overridden(spark, site, tmp_path):
    input_dir = site / "warehouse" / "loaded"
    query_name = "recent_load_gate"
    current_rows = run_cli_query(spark, input_dir, tmp_path / "present", query_name)
    future_rows = run_cli_query(
        spark, input_dir, tmp_path / "later", query_name, "--now", "2200-01-01"
    )
    assert [is_recent for _, is_recent in current_rows + future_rows] == [
        True,
        True,
        False,
        False,
    ]


def test_day_option_filters_drilldown_and_is_rejected_when_unsupported(spark, tmp_path):
    days = ("2026-01-05", "2026-01-06")
    write_parquet(tmp_path / "raw_trips.parquet", schemas.RAW_TRIPS, map(trip, days))
    rain_readings = [
        make_weather_reading(f"{day}T00:51:00", precipitation="T") for day in days
    ]
    write_parquet(tmp_path / "raw_weather.parquet", schemas.RAW_WEATHER, rain_readings)
    rows = run_cli_query(
        spark, tmp_path, tmp_path / "out", "rainy_day_drilldown", "--day", days[1]
    )
    assert [str(row[0]) for row in rows] == [days[1]]
    with pytest.raises(SystemExit, match="takes no --day"):
        main(["query", "trip_kpis", "--inputs", str(tmp_path), "--day", days[1]])


def test_correction_commands_run_end_to_end(site, stored, capsys):
    for _ in range(2):
        assert run_cli(site, "restate", "--loaded-since", "2000-01-01") == 0
    assert collect_sorted_tuples(
        stored["restated_demand_weather"], "weather_category"
    ) == [("freezing",)]
    assert run_cli(site, "record-versions") == 0
    assert run_cli(site, "publish-checked") == 0
    assert (
        stored["trip_versions"].filter("valid_to IS NULL").count()
        == stored["fct_trips"].count()
    )
    capsys.readouterr()
    assert run_cli(site, "reconcile", "--day", "2026-01-05") == 0
    assert "2026-01-05" in capsys.readouterr().out
