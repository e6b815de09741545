"""Tests that retrying failed tasks does not lose or duplicate rows."""

from contextlib import ExitStack

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakemarts.plans.trip_facts import merge_trip_facts
from lakemarts.queries.catalog import sql_definitions
from lakemarts.sources.exports import export_chunks
from lakemarts.sources.feeds import TRIP_FEED, with_load_timestamp
from lakemarts.sources.inputs import InputTables
from lakemarts.sources.landing import unpack_records
from lakemarts.streaming.ingest import load_batch
from tests.support import assert_same_table, run_sql

SQL_DEFINITIONS = sql_definitions()


@pytest.fixture
def data_dir(data_sets):
    return data_sets["awkward"]


@pytest.fixture
def unreliable(spark, data_dir):
    """Return a table reader whose tasks each fail on the first attempt, after emitting their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def read_table(name):
        df = InputTables(spark, data_dir)[name]
        return df.mapInArrow(fail_first_attempt, df.schema)

    return read_table


def test_load_tolerates_task_retries(warehouse, unreliable, data_dir):
    with ExitStack() as cache_stack:
        batch = unpack_records(
            with_load_timestamp(unreliable("landed_trips")), TRIP_FEED, cache_stack
        )
        load_batch(warehouse, TRIP_FEED, batch, "only")
    expected = run_sql(SQL_DEFINITIONS["ingest_trip_files"], data_dir)
    assert_same_table(warehouse["raw_trips"].drop("_load_timestamp"), expected)
    assert warehouse["load_history"].agg(F.sum("row_count")).first() == (
        expected.num_rows,
    )


def test_merge_tolerates_task_retries(warehouse, unreliable, data_dir):
    for _ in range(2):
        merge_trip_facts(warehouse, unreliable("raw_trips"))
    assert_same_table(
        warehouse["fct_trips"], run_sql(SQL_DEFINITIONS["trips_full_refresh"], data_dir)
    )


def test_export_tolerates_task_retries(spark, unreliable, data_dir, tmp_path):
    exported_df = export_chunks(
        unreliable("raw_trips"), ["vendorid"], str(tmp_path / "out")
    )
    assert_same_table(
        exported_df.drop("chunk"), InputTables(spark, data_dir)["raw_trips"]
    )
