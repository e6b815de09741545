"""Tests for table storage, seeds and exports. The malformed seeds are synthetic test data."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from lakemarts.folders import Location
from lakemarts.plans.domains import publish_zone_seed
from lakemarts.schemas import SchemaMismatchError
from lakemarts.settings import BROADCAST_LIMIT_BYTES, overridden
from lakemarts.sources.exports import export_chunks
from lakemarts.sources.tables import AppendOnlyTable, Partitioning, PublishedTable
from tests.support import (
    assert_same_table,
    parse_timestamp,
    count_files_read,
    make_df,
    collect_sorted_tuples,
)

SCHEMA = "t timestamp_ntz, k int, v int"
MONDAY = parse_timestamp("2026-01-05 10:00")
TUESDAY = parse_timestamp("2026-01-06 10:00")
LONG_AGO = parse_timestamp("0999-12-31")


@pytest.fixture(params=[None, Partitioning("day", "t")], ids=["whole", "by_day"])
def table(request, spark, tmp_path):
    return PublishedTable(Location(spark, str(tmp_path / "a table")), request.param)


@pytest.fixture
def daily(spark, tmp_path):
    return PublishedTable(
        Location(spark, str(tmp_path / "daily")), Partitioning("day", "t")
    )


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, SCHEMA, rows)


def inject_task_failure(df):
    """Return a DataFrame with the same columns whose tasks fail when it is evaluated."""
    return df.repartition(2).withColumn("v", F.raise_error("stopped").cast("int"))


def test_replace_overwrites_data_and_schema(spark, table, batch):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(batch((MONDAY, 1, 1), (None, 2, 2)))
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 1, 1), (None, 2, 2)]
    table.replace(make_df(spark, "t timestamp_ntz, note string", [(TUESDAY, "new")]))
    assert collect_sorted_tuples(table.read()) == [(TUESDAY, "new")]


def test_empty_table_preserves_schema(table, batch):
    table.replace(batch())
    assert (table.read().dtypes, collect_sorted_tuples(table.read())) == (
        batch().dtypes,
        [],
    )


def test_external_readers_see_only_current_rows(spark, table, batch):
    table.replace(batch((MONDAY, 9, 9)))
    table.replace(batch())
    table.merge(batch((MONDAY, 1, 1), (MONDAY, 2, 2), (None, 1, 3)), ["t", "k"])
    table.merge(batch((MONDAY, 1, 4), (TUESDAY, 1, 5)), ["t", "k"])
    path = table.location.uri
    expected = [(2,), (3,), (4,), (5,)]
    assert collect_sorted_tuples(spark.read.parquet(path), "v") == expected
    assert (
        duckdb.sql(f"SELECT v FROM '{path}/**/*.parquet' ORDER BY v").fetchall()
        == expected
    )


def test_merge_replaces_all_matched_rows_and_inserts_unmatched_rows(table, batch):
    initial_df = batch(
        (MONDAY, 1, 1), (MONDAY, 1, 2), (MONDAY, None, 3), (MONDAY, 2, 4)
    )
    table.merge(initial_df, ["t", "k"])
    updates_df = batch(
        (MONDAY, 1, 5), (MONDAY, None, 6), (TUESDAY, 1, 7), (TUESDAY, 1, 7)
    )
    for _ in range(2):
        table.merge(updates_df.select("v", "k", "t"), ["t", "k"])
        assert collect_sorted_tuples(table.read(), "v") == [
            (4,),
            (5,),
            (6,),
            (7,),
            (7,),
        ]


def test_merge_handles_batch_above_broadcast_limit(spark, daily, batch):
    daily.replace(batch(*((MONDAY, key, 0) for key in range(40))))
    settings = {
        BROADCAST_LIMIT_BYTES.key: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, settings):
        daily.merge(batch((MONDAY, 0, 1), (MONDAY, 40, 1)), ["t", "k"])
    assert collect_sorted_tuples(daily.read(), "k", "v") == [
        (key, int(key % 40 == 0)) for key in range(41)
    ]
    assert len(daily.read().inputFiles()) == 2


def test_merge_keeps_top_ranked_row_regardless_of_arrival_order(table, batch):
    table.merge(
        batch((MONDAY, 1, 5), (MONDAY, 1, 4), (MONDAY, 2, 1)), ["t", "k"], [F.desc("v")]
    )
    table.merge(batch((MONDAY, 1, 3), (MONDAY, 2, 2)), ["t", "k"], [F.desc("v")])
    assert collect_sorted_tuples(table.read(), "k", "v") == [(1, 5), (2, 2)]


def test_merge_accepts_precomputed_rows_to_replace(table, batch):
    table.replace(
        batch((MONDAY, None, 1), (MONDAY, None, 2), (MONDAY, 2, 3), (None, None, 4))
    )
    updates_df = batch((MONDAY, None, 5), (None, None, 6), (TUESDAY, 1, 7))
    table.merge(
        updates_df, ["t", "k"], replaced=table.read_with_files().filter("k IS NULL")
    )
    assert collect_sorted_tuples(table.read(), "v") == [(3,), (5,), (6,), (7,)]


def test_merge_rejects_schema_mismatch(table, batch):
    df = batch((MONDAY, 1, 1))
    table.replace(df)
    for mismatched_df in (
        df.drop("v"),
        df.withColumn("w", df.v),
        df.withColumn("v", df.v / 2),
    ):
        with pytest.raises(SchemaMismatchError):
            table.merge(mismatched_df, ["t", "k"])
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 1, 1)]


def test_failed_write_leaves_table_unchanged(table, batch):
    df = batch((MONDAY, 1, 1))
    table.replace(df)
    with pytest.raises(PySparkException):
        table.replace(inject_task_failure(df))
    with pytest.raises(PySparkException):
        table.merge(inject_task_failure(df), ["t", "k"])
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 1, 1)]


@pytest.mark.parametrize("renames_done", [1, 2, 3])
@pytest.mark.parametrize("write", ["replace", "merge"])
def test_next_write_completes_interrupted_commit(
    monkeypatch, daily, batch, write, renames_done
):
    daily.replace(batch((MONDAY, 1, 1), (MONDAY, 2, 2)))
    df = batch((MONDAY, 1, 3), (TUESDAY, 1, 4))
    original_move_to = Location.move_to
    completed_moves = []

    def move_or_fail(source, target):
        if len(completed_moves) == renames_done:
            raise OSError("stopped")
        completed_moves.append(original_move_to(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", move_or_fail)
        daily.replace(df) if write == "replace" else daily.merge(df, ["t", "k"])
    monkeypatch.setattr("lakemarts.sources.tables.COMMIT_WAIT_SECONDS", 0)
    with pytest.raises(TimeoutError, match="run its job again"):
        daily.read()
    daily.merge(batch(), ["t", "k"])
    assert (
        collect_sorted_tuples(daily.read(), "v")
        == [(2,), (3,), (4,)][write == "replace" :]
    )


def test_merge_rewrites_only_files_with_matching_keys(daily, batch):
    daily.replace(batch((LONG_AGO, 1, 1), (TUESDAY, 1, 2), (None, 1, 3)))
    files = set()
    for key in range(18):
        daily.merge(batch((MONDAY, key, 0), (MONDAY, 100 + key, 0)), ["t", "k"])
        assert files < (files := set(daily.read().inputFiles()))
    daily.merge(batch((MONDAY, 7, 1)), ["t", "k"])
    assert len(files - set(daily.read().inputFiles())) == 1
    assert collect_sorted_tuples(daily.read().filter("k % 100 = 7"), "k", "v") == [
        (7, 1),
        (107, 0),
    ]
    assert daily.read().count() == 39
    assert collect_sorted_tuples(daily.read_newest_period()) == [(TUESDAY, 1, 2)]


@pytest.mark.parametrize(
    ("grain", "period", "rows"), [("day", "2026-01-05", 1), ("month", "2026-01-01", 2)]
)
def test_period_filter_prunes_partitions(spark, tmp_path, batch, grain, period, rows):
    table = PublishedTable(
        Location(spark, f"{tmp_path}/split"), Partitioning("period", "t", grain)
    )
    table.replace(
        batch((LONG_AGO, 1, 1), (MONDAY, 1, 2), (TUESDAY, 1, 3), (None, 1, 4))
    )
    for df in (table.read(), spark.read.parquet(table.location.uri)):
        filtered_df = df.filter(f"period = '{period}'")
        assert (filtered_df.count(), count_files_read(filtered_df)) == (rows, 1)
    assert table.read().columns == batch().columns


def test_incremental_read_skips_files_from_older_loads(spark, tmp_path, batch):
    load_dfs = [
        batch((load_time, 1, 1)).toDF("_load_timestamp", "k", "v")
        for load_time in (MONDAY, TUESDAY)
    ]
    table = AppendOnlyTable(Location(spark, str(tmp_path / "raw")), load_dfs[0].schema)
    for load_id, df in enumerate([*load_dfs, load_dfs[0].limit(0)]):
        table.append(df, str(load_id))
    recent_df = table.read(since=TUESDAY)
    assert (count_files_read(recent_df), collect_sorted_tuples(recent_df)) == (
        1,
        [(TUESDAY, 1, 1)],
    )
    assert (
        collect_sorted_tuples(table.read(since=parse_timestamp("2026-01-06 10:01")))
        == []
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path, batch):
    table = AppendOnlyTable(Location(spark, str(tmp_path / "raw")), batch().schema)
    assert collect_sorted_tuples(table.read()) == []
    with pytest.raises(PySparkException):
        table.append(inject_task_failure(batch((MONDAY, 1, 1))), "first")
    assert collect_sorted_tuples(table.read()) == []
    for load_id in ("first", "first", "second"):
        table.append(batch((MONDAY, 1, 1)), load_id)
    assert collect_sorted_tuples(table.read()) == [(MONDAY, 1, 1)] * 2


def test_warehouse_read_rejects_schema_mismatch(spark, warehouse):
    warehouse.publish(dim_pickup_zones=spark.range(1).toDF("zone_id"))
    with pytest.raises(SchemaMismatchError, match="borough"):
        warehouse["dim_pickup_zones"]


def test_seed_preserves_whitespace_and_special_characters(warehouse, tmp_path):
    seed_path = tmp_path / "zones.csv"
    header = "LocationID,Borough,Zone,service_zone\n"
    csv_rows = '1, a ,"Café, ""Old""\nTown",N/A\n2,"",,back\\slash\n'
    seed_path.write_text(header + csv_rows, encoding="utf-8")
    for _ in range(2):
        publish_zone_seed(warehouse, str(seed_path))
        assert collect_sorted_tuples(warehouse["dim_pickup_zones"]) == [
            (1, " a ", 'Café, "Old"\nTown', "N/A"),
            (2, None, None, "back\\slash"),
        ]


@pytest.mark.parametrize(
    "text",
    [
        "locationid,zone,borough,service_zone\n1,a,b,c",
        "locationid,borough,zone,service_zone\nx,a,b,c",
    ],
)
def test_malformed_seed_is_not_published(warehouse, tmp_path, text):
    (tmp_path / "zones.csv").write_text(text)
    with pytest.raises(Exception, match="zones.csv"):
        publish_zone_seed(warehouse, str(tmp_path / "zones.csv"))
    assert not warehouse.published("dim_pickup_zones").exists()


@pytest.mark.parametrize(
    ("size", "chunks"), [(10, [1, 1, 2, 2, 3, 3, 4, 4, 4, 4]), (3, [1, 2, 3]), (0, [])]
)
def test_export_assigns_remainder_to_last_chunk(spark, tmp_path, size, chunks):
    exported_df = export_chunks(spark.range(size), ["id"], str(tmp_path / "out"))
    assert collect_sorted_tuples(exported_df, "id", "chunk") == list(enumerate(chunks))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_round_trip_preserves_rows(spark, tmp_path, file_format):
    texts = [None, "", " a ", 'say "x", y', "two\nlines", "é\\"]
    rows = [
        (parse_timestamp("2026-03-08 02:30:00.000001"), 0.1 * n, text)
        for n, text in enumerate(texts)
    ] * 2
    source_df = make_df(
        spark, "t timestamp_ntz, x double, note string", [*rows, (None, None, None)]
    )
    exported_df = export_chunks(
        source_df, ["t"], str(tmp_path / "out"), file_format=file_format
    )
    assert_same_table(exported_df.drop("chunk"), source_df)
    assert collect_sorted_tuples(exported_df.groupBy("chunk").count()) == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 4),
    ]


def test_export_writes_single_chunk_and_rejects_existing_path(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert collect_sorted_tuples(
        export_chunks(spark.range(10), ["id"], str(output_dir), only=2), "id"
    ) == [(2,), (3,)]
    rows_on_disk = [
        (
            file.parent.name,
            pq.read_metadata(file).row_group(0).column(0).compression,
            row_id,
        )
        for file in output_dir.rglob("part-*")
        for row_id in pq.read_table(file)["id"].to_pylist()
    ]
    assert sorted(rows_on_disk) == [("chunk=2", "SNAPPY", 2), ("chunk=2", "SNAPPY", 3)]
    with pytest.raises(AnalysisException, match="already exists"):
        export_chunks(spark.range(10), ["id"], str(output_dir))


@pytest.mark.parametrize(
    "options", [{"file_format": "xml"}, {"chunks": 0}, {"only": 5}]
)
def test_export_rejects_invalid_options(spark, tmp_path, options):
    with pytest.raises(ValueError):
        export_chunks(spark.range(1), ["id"], str(tmp_path / "out"), **options)
