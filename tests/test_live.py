"""Tests that streaming results are independent of arrival order, batching and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakemarts import schemas
from lakemarts.plans.domains import publish_hourly_weather
from lakemarts.plans.views import MartViews
from lakemarts.queries.catalog import sql_definitions
from lakemarts.settings import BYTES_PER_BATCH, STATE_PARTITIONS, overridden
from lakemarts.sources.inputs import InputTables
from lakemarts.sources.tables import AppendOnlyTable, PublishedTable
from lakemarts.streaming import live
from tests.support import (
    assert_same_table,
    raw_weather,
    make_weather_reading,
    run_sql,
    trip,
    collect_sorted_tuples,
    wait_for_rows,
    write_parquet,
)

# Reference query that defines the expected final rows of each streaming table.
QUERIES = {
    live.HOURLY_DEMAND: "stream_hourly_demand",
    live.DAILY_REVENUE: "stream_daily_zone_revenue",
    live.STATION_HOURS: "stream_station_hour_upsert",
    live.TRIP_WEATHER: "stream_trip_weather",
}


def split_into_shuffled_batches(path, num_batches):
    table = pq.read_table(path)
    shuffled_indices = random.Random(5).sample(range(table.num_rows), table.num_rows)
    return [
        table.take(shuffled_indices[start::num_batches]) for start in range(num_batches)
    ]


@pytest.fixture
def scenario(spark, warehouse, data_sets, tmp_path, table):
    """Return helpers to write input batches, run the streaming job and verify the final rows."""
    raw_table = "raw_weather" if table == live.STATION_HOURS else "raw_trips"
    full_data_dir = data_sets["awkward"]
    batches = split_into_shuffled_batches(
        Path(full_data_dir) / f"{raw_table}.parquet", 3
    )
    source_dir = tmp_path / f"{raw_table}.parquet"
    source_dir.mkdir()
    views = MartViews.over(spark, full_data_dir)
    start_query = {
        live.HOURLY_DEMAND: live.maintain_hourly_demand,
        live.DAILY_REVENUE: partial(live.maintain_daily_zone_revenue, lookups=views),
        live.STATION_HOURS: live.maintain_station_hours,
        live.TRIP_WEATHER: partial(live.tag_trips_with_weather, lookups=views),
    }[table]

    def write_batches(*indices):
        for index in indices:
            pq.write_table(batches[index], source_dir / f"{index}.parquet")

    def run():
        with overridden(spark, {BYTES_PER_BATCH.key: "1"}):
            stream_df = InputTables(spark, str(tmp_path)).stream(raw_table)
        start_query(warehouse, stream_df).awaitTermination()

    def verify():
        assert_same_table(
            warehouse[table], run_sql(sql_definitions()[QUERIES[table]], full_data_dir)
        )

    return write_batches, run, verify


@pytest.mark.parametrize("table", live.TABLES)
def test_result_is_independent_of_arrival_order_batching_and_restarts(scenario):
    write_batches, run, verify = scenario
    write_batches(0)
    run()
    write_batches(1, 2)
    run()
    run()
    verify()


@pytest.mark.parametrize("table", live.TABLES)
def test_batch_replay_after_write_is_idempotent(monkeypatch, scenario):
    write_batches, run, verify = scenario

    def fail_after(write_method):
        def wrapper(*args, **kwargs):
            write_method(*args, **kwargs)
            raise OSError("stopped before the checkpoint was written")

        return wrapper

    write_batches(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PublishedTable, "merge", fail_after(PublishedTable.merge))
        patch.setattr(AppendOnlyTable, "append", fail_after(AppendOnlyTable.append))
        run()
    run()
    verify()


@pytest.mark.parametrize("table", [live.HOURLY_DEMAND])
def test_state_partition_count_is_independent_of_shuffle_partitions(
    spark, warehouse, scenario, table
):
    write_batches, run, _ = scenario
    write_batches(0)
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 500, STATE_PARTITIONS.key: 3}
    ):
        run()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    state_metadata_df = spark.read.format("state-metadata").load(
        warehouse.checkpoint(table)
    )
    assert state_metadata_df.first()["numPartitions"] == 3


def test_running_query_enriches_trips_with_newly_published_weather(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "raw_trips.parquet"
    source_dir.mkdir()
    stream_df = InputTables(spark, str(tmp_path)).stream("raw_trips")
    query = live.tag_trips_with_weather(
        warehouse, stream_df, warehouse, every="100 milliseconds"
    )
    try:
        for count, temperature in enumerate(["-5", "30"], start=1):
            publish_hourly_weather(
                warehouse,
                raw_weather(spark, make_weather_reading(temperature=temperature)),
            )
            write_parquet(tmp_path / "draft", schemas.RAW_TRIPS, [trip()])
            (tmp_path / "draft").rename(source_dir / f"{count}.parquet")
            wait_for_rows(query, warehouse, live.TRIP_WEATHER, count)
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse[live.TRIP_WEATHER], "weather_category") == [
        ("freezing",),
        ("hot",),
    ]
