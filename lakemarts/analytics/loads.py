"""Load history, freshness and reconciliation reports for the raw tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.functions.clock import timestamp_ntz_literal
from lakemarts.operators.series import constant_rows
from lakemarts.operators.unions import union_relations
from lakemarts.quality.groups import source_freshness
from lakemarts.schemas import LOAD_TIME
from lakemarts.sources.feeds import LOADED, PARTIALLY_LOADED

# Maps each source to its raw table.
RAW_TABLES = {"trips": "raw_trips", "weather": "raw_weather"}


def recent_loads(
    history: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Report whether each raw table had an error-free file load within ``lookback`` of ``now``."""
    file_counts = _aggregate_recent_loads(
        history, now, lookback, F.count("*").alias("files")
    )
    return file_counts.select(
        "table_name", F.isnotnull("files").alias("has_recent_load")
    )


def last_load_status(
    history: DataFrame, now: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return each source's latest modification time among files fully loaded in ``lookback``."""
    last_modified = F.max("file_last_modified").alias("last_load")
    return _aggregate_recent_loads(history, now, lookback, last_modified).select(
        "source", "last_load"
    )


def raw_table_freshness(
    raw_tables: Mapping[str, DataFrame], now: datetime
) -> DataFrame:
    """Return each table's size, latest load time and freshness status."""
    freshness = {
        name: source_freshness(df, LOAD_TIME, now) for name, df in raw_tables.items()
    }
    return union_relations(freshness, source_column_name="table_name")


def reconcile_load_history(
    history: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    statuses: Sequence[str] = (LOADED, PARTIALLY_LOADED),
) -> DataFrame:
    """Return the loads whose row count in the raw table differs from the load history."""
    raw_rows = union_relations(
        raw_tables, include=[LOAD_TIME], source_column_name="table_name"
    )
    stored = raw_rows.select(
        "table_name", F.col(LOAD_TIME).alias("load_time"), F.lit(1).alias("stored")
    )
    logged = history.filter(
        F.col("table_name").isin(*raw_tables) & F.col("status").isin(*statuses)
    )
    combined = stored.unionByName(
        logged.select("table_name", "load_time", "row_count"), allowMissingColumns=True
    )
    load_counts = combined.groupBy("table_name", "load_time").agg(
        F.count("stored").alias("stored_rows"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("logged_rows"),
    )
    return load_counts.filter(F.col("stored_rows") != F.col("logged_rows"))


def _aggregate_recent_loads(
    history: DataFrame, now: datetime, lookback: timedelta, agg_expr: Column
) -> DataFrame:
    """Aggregate recent error-free loads to one row per source, with null if a source has none."""
    is_recent = F.col("load_time").between(
        timestamp_ntz_literal(now - lookback), timestamp_ntz_literal(now)
    )
    loads = history.filter(is_recent & (F.col("status") == LOADED))
    sources = constant_rows(
        history.sparkSession, source=RAW_TABLES, table_name=RAW_TABLES.values()
    )
    return sources.join(loads.groupBy("table_name").agg(agg_expr), "table_name", "left")


def trip_file_report(load_history: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Return each logged trip file's load status, with statistics for its rows in the raw table."""
    file_stats = raw_trips.groupBy("file_name").agg(
        F.count("passenger_count").alias("with_passengers"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        F.sum("total_amount").alias("total_revenue"),
    )
    trip_loads = load_history.filter(F.col("table_name") == RAW_TABLES["trips"])
    load_results = trip_loads.select("file_name", "status", "row_count", "error_count")
    return load_results.join(file_stats, "file_name", "left").fillna(
        0, "with_passengers"
    )
