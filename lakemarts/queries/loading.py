"""Queries for file ingestion, exports and load monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.analytics import loads
from lakemarts.queries import REPORT_TIME
from lakemarts.schemas import LOAD_TIME, RAW_PICKUP
from lakemarts.session import create_scratch_dir
from lakemarts.sources.exports import export_chunks
from lakemarts.sources.feeds import TRIP_FEED, WEATHER_FEED, Feed, with_load_timestamp
from lakemarts.sources.inputs import InputTables
from lakemarts.sources.landing import LandingSource, landed_table, trip_files
from lakemarts.sources.warehouse import Warehouse
from lakemarts.streaming.ingest import ingest


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed trip records into a raw table and return the loaded rows."""
    source = landed_table(InputTables(spark, data_dir), "landed_trips")
    return _ingest_and_read(spark, TRIP_FEED, source).drop(LOAD_TIME)


def ingest_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed weather lines into a raw table and return the loaded rows."""
    source = landed_table(InputTables(spark, data_dir), "landed_weather")
    return _ingest_and_read(spark, WEATHER_FEED, source).drop(LOAD_TIME)


def backfill_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill legacy-schema trip files into a raw table and return the converted fields."""
    source = trip_files(spark, InputTables(spark, data_dir).path("legacy_trips"))
    return _ingest_and_read(spark, TRIP_FEED, source).select(*schemas.TRIP_FIELDS.names)


def quarantine_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed trip records that fail type conversion and report the invalid field."""
    rejected = _quarantine_and_read(
        TRIP_FEED, InputTables(spark, data_dir)["landed_trips"]
    )
    return rejected.select("file_name", "row_no", "bad_field", "bad_value")


def quarantine_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed weather lines with their full text and rejection reason."""
    rejected = _quarantine_and_read(
        WEATHER_FEED, InputTables(spark, data_dir)["landed_weather"]
    )
    return rejected.drop(LOAD_TIME)


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the loaded and rejected record counts for each landed file."""
    inputs = InputTables(spark, data_dir)
    trips = TRIP_FEED.file_outcomes(
        TRIP_FEED.inspect(with_load_timestamp(inputs["landed_trips"]))
    )
    weather = WEATHER_FEED.file_outcomes(
        WEATHER_FEED.inspect(with_load_timestamp(inputs["landed_weather"]))
    )
    history = Warehouse.temporary(spark).loaded("load_history")
    history.append(trips.union(weather), "audit")
    return history.read().drop("load_time")


def recent_load_gate(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Check whether each raw table had an error-free load in the last six hours."""
    return loads.recent_loads(InputTables(spark, data_dir)["load_history"], now)


def last_load_status(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest file loaded by each domain in the last seven days."""
    return loads.last_load_status(InputTables(spark, data_dir)["load_history"], now)


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report each raw table's size and freshness: warning after 6 hours, error after 24."""
    return loads.raw_table_freshness(_raw_tables(InputTables(spark, data_dir)), now)


def reconcile_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads whose logged row count does not match the raw tables."""
    inputs = InputTables(spark, data_dir)
    return loads.reconcile_load_history(inputs["load_history"], _raw_tables(inputs))


def export_trip_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw trips as four Parquet chunks in pickup order and summarize each chunk."""
    raw_trips = InputTables(spark, data_dir)["raw_trips"]
    output_path = f"{create_scratch_dir(spark, 'export')}/trips"
    exported_df = export_chunks(raw_trips, [F.asc_nulls_last(RAW_PICKUP)], output_path)
    return _summarize_chunks(exported_df, RAW_PICKUP, "pickup")


def export_weather_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw weather as four CSV chunks in load order and summarize each chunk."""
    raw_weather = InputTables(spark, data_dir)["raw_weather"]
    output_path = f"{create_scratch_dir(spark, 'export')}/weather"
    exported_df = export_chunks(
        raw_weather, [LOAD_TIME], output_path, file_format="csv"
    )
    return _summarize_chunks(exported_df, LOAD_TIME, "load")


def _ingest_and_read(
    spark: SparkSession, feed: Feed, arrivals: LandingSource
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    ingest(warehouse, feed, arrivals).awaitTermination()
    return warehouse[feed.raw_table]


def _quarantine_and_read(feed: Feed, landed_df: DataFrame) -> DataFrame:
    quarantine = Warehouse.temporary(landed_df.sparkSession).loaded(feed.quarantine)
    quarantine.append(
        feed.rejected(feed.inspect(with_load_timestamp(landed_df))), "inspection"
    )
    return quarantine.read()


def _raw_tables(inputs: InputTables) -> dict[str, DataFrame]:
    return {name: inputs[name] for name in loads.RAW_TABLES.values()}


def _summarize_chunks(exported_df: DataFrame, column: str, label: str) -> DataFrame:
    return exported_df.groupBy("chunk").agg(
        F.count("*").alias("row_count"),
        F.min(column).alias(f"first_{label}"),
        F.max(column).alias(f"last_{label}"),
    )
