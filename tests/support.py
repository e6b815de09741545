"""Helpers for building small test inputs and comparing results."""

import contextlib
import io
import math
import re
import time
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemarts import schemas
from lakemarts.models.weather import CITY_STATION
from lakemarts.settings import overridden
from lakemarts.sources.feeds import WEATHER_LAYOUT


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def to_epoch_micros(text):
    return (parse_timestamp(text) - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def trip(pickup="2026-01-05 10:00", minutes=10, loaded="2026-01-06", **fields):
    """Build a raw trip record, using typical defaults for unspecified fields."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": to_epoch_micros(pickup),
        "tpep_dropoff_datetime": to_epoch_micros(pickup) + int(minutes * 60_000_000),
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "_load_timestamp": parse_timestamp(loaded),
    } | fields


def make_weather_reading(date="2026-01-05T10:51:00", loaded="2026-01-06", **fields):
    """Build a raw weather reading, defaulting to dry, mild conditions at the city station."""
    return {
        "station": CITY_STATION.station_id,
        "station_name": "AIRPORT",
        "date": date,
        "temperature": "15",
        "precipitation": "0",
        "_load_timestamp": parse_timestamp(loaded),
    } | fields


def make_weather_line(width=WEATHER_LAYOUT.width, **fields):
    """Build a pipe-delimited weather line with each value verbatim at its field's position."""
    values_by_position = {
        WEATHER_LAYOUT.positions[name]: text for name, text in fields.items()
    }
    return "|".join(
        values_by_position.get(position, "") for position in range(1, width + 1)
    )


def make_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, using Arrow so the job needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def raw_trips(spark, *rows):
    return make_df(spark, schemas.RAW_TRIPS, rows)


def raw_weather(spark, *rows):
    return make_df(spark, schemas.RAW_WEATHER, rows)


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as deterministically sorted tuples, with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df, column):
    """Collect one column as a list, preserving the DataFrame's row order."""
    return df.select(column).toArrow().column(0).to_pylist()


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def wait_for_rows(query, warehouse, table, min_rows):
    """Wait up to 60 seconds for a streaming query to bring ``table`` to at least ``min_rows`` rows."""
    deadline = time.monotonic() + 60
    while warehouse[table].count() < min_rows and time.monotonic() < deadline:
        query.processAllAvailable()


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_files_read(df):
    """Execute ``df`` and return its scan's ``numFiles`` metric. Assumes a single scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def count_table_scans(spark, table, job):
    """Count the Parquet scans of ``table`` in the final plans of the queries run by ``job``."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(50)
        return [recent.apply(index) for index in range(recent.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job().collect()
    scan_count = 0
    for execution in get_recent_executions():
        if execution.executionId() not in previous_ids:
            tree, _, details = execution.physicalPlanDescription().partition("\n\n")
            executed_scan_ids = set(
                re.findall(
                    r"Scan parquet +\((\d+)\)", tree.split("== Initial Plan ==")[0]
                )
            )
            scans = re.findall(
                r"\((\d+)\) Scan parquet.*?Location: ([^\n]*)", details, re.DOTALL
            )
            scan_count += sum(
                scan_id in executed_scan_ids and f"/{table}.parquet" in location
                for scan_id, location in scans
            )
    return scan_count


def collect_stage_metrics(spark, job):
    """Run ``job`` and return Spark's metrics for each stage, including row and task counts."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def _sorted_rows(table):
    """Return sorted row tuples, comparing rounded floats and using exact values only for ties."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: ([_sort_key(value, 6) for value in row], repr(row))
    )


def _sort_key(value, decimals):
    if value is None:
        return (2, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (0, round(value, decimals))
    return (0, value)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
