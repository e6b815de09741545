"""Scalability tests for query plans: pushdown, shuffles, skew and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.models.trips import fct_trips
from lakemarts.operators.dedupe import deduplicate
from lakemarts.operators.joins import broadcast_if_small, anti_join_null_safe
from lakemarts.operators.ordering import with_row_number
from lakemarts.plans.refresh import build_marts
from lakemarts.plans.trip_facts import incremental_rows
from lakemarts.plans.trip_versions import record_trip_versions
from lakemarts.quality.sequences import sequential_values
from lakemarts.queries.catalog import all_queries
from lakemarts.session import materialized, run_concurrently, create_scratch_dir
from lakemarts.settings import BROADCAST_LIMIT_BYTES, overridden
from lakemarts.sources.inputs import InputTables
from tests.support import (
    assert_same_table,
    count_files_read,
    make_df,
    to_epoch_micros,
    get_physical_plan,
    raw_trips,
    raw_weather,
    make_weather_reading,
    count_table_scans,
    collect_stage_metrics,
    trip,
    collect_sorted_tuples,
    write_parquet,
)

QUERIES = all_queries()

# Make Spark plan queries as if every table were large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan(spark, data_sets):
    return lambda name: get_physical_plan(QUERIES[name](spark, data_sets["sf0.001"]))


def nodes(plan_text, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan_text, re.MULTILINE))


def test_panel_query_prunes_columns_and_pushes_down_filters(plan):
    plan_text = plan("demand_by_hour")
    assert (
        "ReadSchema: struct<tpep_pickup_datetime:bigint,tpep_dropoff_datetime:bigint>"
        in plan_text
    )
    assert "ReadSchema: struct<station:string,date:string>" in plan_text
    assert "EqualTo(station,USW00014732)" in plan_text
    assert "md5" not in plan_text and "Python" not in plan_text


def test_incremental_watermark_filter_is_pushed_down(spark, data_sets):
    raw_df = InputTables(spark, data_sets["sf0.001"])["raw_trips"]
    existing_df = fct_trips(raw_trips(spark, trip("2026-03-01 12:00")))
    pushed_filter = (
        f"GreaterThan(tpep_pickup_datetime,{to_epoch_micros('2026-03-01 12:00')})"
    )
    assert pushed_filter in get_physical_plan(
        fct_trips(incremental_rows(raw_df, existing_df))
    )


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("check_with_thresholds", "raw_trips", 1),
        ("trip_check_suite", "raw_trips", 2),
        ("publish_checked_trips", "raw_trips", 1),
        ("check_hourly_sequence", "raw_weather", 1),
        ("trip_weather_detail", "raw_weather", 1),
        ("rain_effect_by_hour", "raw_weather", 1),
        ("tip_rate_quantiles_by_weather", "raw_weather", 1),
    ],
)
def test_queries_avoid_redundant_raw_table_scans(spark, data_sets, name, table, scans):
    assert (
        count_table_scans(
            spark, table, lambda: QUERIES[name](spark, data_sets["sf0.001"])
        )
        == scans
    )


def test_long_sequence_is_checked_in_buckets_without_materializing(spark):
    value_col = F.when(F.col("id") < 100_000, F.col("id")).otherwise(4095).alias("v")
    df = spark.range(170_000).filter("id NOT BETWEEN 4096 AND 8191").select(value_col)
    violations_df = sequential_values(df, "v")
    assert violations_df.inputFiles() == [] and "FLOOR" in get_physical_plan(
        violations_df
    )
    counts_df = violations_df.groupBy("v", "previous_v").count()
    assert collect_sorted_tuples(counts_df) == [(4095, 4095, 70_000), (8192, 4095, 1)]


def test_deduplication_drops_duplicates_before_shuffle(plan):
    plan_text = plan("deduplicate_trips")
    assert (nodes(plan_text, "WindowGroupLimit"), nodes(plan_text, "Exchange")) == (
        2,
        1,
    )


def test_hot_key_duplicates_are_flagged_across_partitions(spark):
    df = spark.range(64_000, numPartitions=64).select(
        F.lit(1).alias("k"), F.lit(1).alias("v")
    )
    with overridden(spark, LARGE_TABLE_CONF):
        flagged_df = deduplicate(df, ["k"], ["v"], flag="is_first")
        partition_stats_df = flagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if("is_first")
        )
        _, partition_sizes, first_row_counts = zip(*partition_stats_df.collect())
    assert (sum(partition_sizes), sum(first_row_counts)) == (64_000, 1) and max(
        partition_sizes
    ) <= 16_000


def test_materialized_split_supports_partition_pruning(spark):
    df = spark.range(10, numPartitions=1).withColumn("is_low", F.col("id") < 3)
    materialized_df = materialized(df, split_by="is_low")
    assert_same_table(materialized_df, df)
    assert (
        len(materialized_df.inputFiles()) == 2
        and count_files_read(materialized_df.filter("is_low")) == 1
    )


def test_version_lookup_scans_history_once_and_skips_new_dates(spark, warehouse):
    num_rows = 1000
    record_trip_versions(
        warehouse, raw_trips(spark, *(trip(vendorid=n) for n in range(num_rows)))
    )
    new_trips = [
        trip("2026-02-05 10:00", loaded="2026-02-06", vendorid=n)
        for n in range(num_rows)
    ]
    batch_df = raw_trips(spark, *new_trips, trip(loaded="2026-02-06", tip_amount=3.0))
    with overridden(spark, LARGE_TABLE_CONF | {BROADCAST_LIMIT_BYTES.key: "1000"}):
        stages = collect_stage_metrics(
            spark, lambda: record_trip_versions(warehouse, batch_df)
        )
    # History is read three times (watermark, version lookup, file rewrite); the batch is read once.
    assert sum(stage.inputRecords() for stage in stages) < 4.5 * num_rows
    # Only incoming rows are shuffled: to deduplicate per load, number versions and partition by month.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3.5 * num_rows
    assert collect_sorted_tuples(
        warehouse["trip_versions"].groupBy("version").count()
    ) == [(1, 2 * num_rows), (2, 1)]


def test_daily_and_hourly_aggregates_share_one_scan(spark, warehouse):
    num_rows = 1000
    inputs = {
        "raw_trips": raw_trips(spark, *[trip()] * num_rows),
        "raw_weather": raw_weather(spark, make_weather_reading()),
        "taxi_zones": make_df(spark, schemas.TAXI_ZONES, [(1, "North", "Dock", "EWR")]),
    }
    stages = collect_stage_metrics(
        spark, lambda: build_marts(warehouse, inputs, full_refresh=True)
    )
    # The second fact table scan builds the trip-level mart.
    assert sum(stage.inputRecords() for stage in stages) // num_rows == 2


def test_small_weather_table_is_broadcast_without_shuffling_trips(spark, plan):
    with overridden(spark, LARGE_TABLE_CONF):
        plan_text = plan("trip_weather_detail")
    assert (nodes(plan_text, "BroadcastHashJoin"), nodes(plan_text, "Exchange")) == (
        1,
        0,
    )


def test_large_weather_table_uses_shuffle_join_with_same_result(spark, data_sets):
    detail_query = QUERIES["trip_weather_detail"]
    data_dir = data_sets["sf0.001"]
    with overridden(spark, LARGE_TABLE_CONF | {BROADCAST_LIMIT_BYTES.key: "1000"}):
        shuffled_df = detail_query(spark, data_dir)
        assert "Broadcast" not in get_physical_plan(shuffled_df)
        arrow_table = shuffled_df.toArrow()
    assert_same_table(arrow_table, detail_query(spark, data_dir))


@pytest.mark.parametrize("payload", ["repeat('x', 5000)", "sequence(1, 5000)"])
def test_wide_rows_over_size_limit_are_not_broadcast(spark, payload):
    with overridden(spark, LARGE_TABLE_CONF | {BROADCAST_LIMIT_BYTES.key: "1000"}):
        lookup_df = broadcast_if_small(
            spark.range(1).withColumn("payload", F.expr(payload))
        )
        assert "Broadcast" not in get_physical_plan(
            spark.range(10).join(lookup_df, "id")
        )


def test_anti_join_splits_skewed_partitions(spark):
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("k")
    df = spark.range(100_000, numPartitions=8).select("id", skewed_key)
    with overridden(spark, LARGE_TABLE_CONF):
        unmatched_df = anti_join_null_safe(df, df.filter("id > 10"), ["k"])
        assert unmatched_df.collect() == [(10, 10)]
        assert "skew=true" in get_physical_plan(unmatched_df)


def test_row_numbering_distributes_ties_across_tasks(spark):
    df = spark.range(80_000, numPartitions=16).select(F.lit(1).alias("v"))
    numbered_df = with_row_number(df, ["v"], "n")
    assert (
        max(pq.read_metadata(file).num_rows for file in numbered_df.inputFiles())
        <= 20_000
    )
    row_number_stats = numbered_df.agg(
        F.count_distinct("n"), F.min("n"), F.max("n")
    ).first()
    assert row_number_stats == (80_000, 1, 80_000)


def test_skewed_hour_is_aggregated_without_join_explosion(spark, tmp_path):
    num_rows = 100_000
    write_parquet(
        tmp_path / "raw_trips.parquet", schemas.RAW_TRIPS, [trip()] * num_rows
    )
    rainy_reading = make_weather_reading(precipitation="T")
    write_parquet(
        tmp_path / "raw_weather.parquet",
        schemas.RAW_WEATHER,
        [rainy_reading] * num_rows,
    )

    def run_query(name, *columns):
        return collect_sorted_tuples(QUERIES[name](spark, str(tmp_path)), *columns)

    assert run_query("check_equal_zone_rowcounts", "count_b") == [(num_rows**2,)]
    assert run_query("check_trip_id_cardinality", "num_rows") == [
        (num_rows,),
        (num_rows**2,),
    ]
    assert run_query("tip_rate_quantiles_by_weather", "pair_count", "p50") == [
        (num_rows**2, 0.2)
    ]
    assert run_query("rainy_day_drilldown", "trip_count") == [(num_rows**3,)]
    assert run_query("rain_effect_by_hour", "raining") == [(num_rows,)]
    assert run_query("payment_mix_by_weather", "credit_card_pct") == [(100,)]
    assert (
        sum(failures for (failures,) in run_query("derived_check_suite", "failures"))
        == 2
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialized(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    job_results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            lambda: 1 / 0, lambda: job_results.append(spark.range(5).count())
        )
    assert job_results == [5]
