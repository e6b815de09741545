"""Tests for discovering and reading input tables in a directory."""

import pytest
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.queries import live, transforms
from lakemarts.queries.catalog import sql_definitions
from lakemarts.sources.inputs import InputTables
from tests.support import (
    assert_same_table,
    run_sql,
    trip,
    collect_sorted_tuples,
    write_parquet,
)


@pytest.fixture(scope="module")
def partitioned(spark, data_sets, tmp_path_factory):
    """Write the edge-case trips and zones, partitioning trips by a schema and a non-schema column."""
    data_dir = tmp_path_factory.mktemp("partitioned")
    source_tables = InputTables(spark, data_sets["awkward"])
    trips_df = source_tables["raw_trips"].withColumn("region", F.lit("city"))
    trips_df.write.partitionBy("region", "pulocationid").parquet(
        str(data_dir / "raw_trips.parquet")
    )
    source_tables["taxi_zones"].write.parquet(str(data_dir / "taxi_zones.parquet"))
    return str(data_dir)


def test_lists_only_existing_tables_matching_prefixes(spark, partitioned):
    assert list(InputTables(spark, partitioned)) == ["raw_trips", "taxi_zones"]
    raw_tables = InputTables(spark, partitioned, prefixes=["raw_"])
    assert len(raw_tables) == 1
    with pytest.raises(KeyError):
        raw_tables["taxi_zones"]


def test_partitioned_batch_read_matches_unpartitioned(spark, data_sets, partitioned):
    trips_df = InputTables(spark, partitioned)["raw_trips"]
    assert trips_df.schema == schemas.RAW_TRIPS
    assert_same_table(trips_df, InputTables(spark, data_sets["awkward"])["raw_trips"])


def test_partitioned_streaming_read_matches_unpartitioned(
    spark, data_sets, partitioned
):
    expected = run_sql(
        sql_definitions()["stream_daily_zone_revenue"], data_sets["awkward"]
    )
    assert_same_table(live.stream_daily_zone_revenue(spark, partitioned), expected)


def test_discovers_new_table_by_name_pattern(spark, tmp_path):
    for name in ("raw_trips", "raw_trips_2027", "landed_trips_2027", "orders"):
        write_parquet(tmp_path / f"{name}.parquet", schemas.RAW_TRIPS, [trip()])
    write_parquet(tmp_path / "raw_weather.parquet", schemas.RAW_WEATHER, [])
    union_df = transforms.union_tables_by_pattern(spark, str(tmp_path))
    assert collect_sorted_tuples(union_df, "source_relation") == [
        ("raw_trips",),
        ("raw_trips_2027",),
    ]
