"""Maintain an SCD Type 2 history of corrections to each trip's charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemarts.functions.clock import from_epoch_micros, to_epoch_micros
from lakemarts.models.pickups import pickup_date
from lakemarts.models.trips import valid_trips
from lakemarts.operators.dedupe import deduplicate
from lakemarts.operators.joins import broadcast_if_small, join_null_safe
from lakemarts.schemas import LOAD_TIME, RAW_PICKUP, RAW_TRIP_KEY
from lakemarts.session import materialized
from lakemarts.sources.warehouse import Warehouse

TABLE = "trip_versions"

_AMOUNT_COLUMNS = ("total_amount", "fare_amount", "tip_amount")
_TRACKED_COLUMNS = (*_AMOUNT_COLUMNS, "payment_type")


def record_trip_versions(warehouse: Warehouse, raw_trips: DataFrame) -> None:
    """Insert a version for each record that changes a trip's charges, and close the previous one.

    Comparisons are null-safe, amounts are rounded to cents, and reverting to earlier values counts
    as a change. The current version has a null ``valid_to``. Loads must become visible atomically
    and in order. Reprocessing a load is idempotent, so the history does not depend on when or how
    often this runs.
    """
    table = warehouse.published(TABLE)
    table.finish_commit()
    if not table.exists():
        table.replace(_changed_versions(_deduplicate_per_load(raw_trips)))
        return
    history = table.read_with_files()
    day = F.unix_date(pickup_date(history))
    latest_by_day = dict(
        history.groupBy(day).agg(to_epoch_micros(F.max("valid_from"))).collect()
    )
    watermark = max(
        (ts for ts in latest_by_day.values() if ts is not None), default=None
    )
    if watermark is not None:
        raw_trips = raw_trips.filter(
            F.col(LOAD_TIME) >= from_epoch_micros(F.lit(watermark))
        )
    # Only trips whose pickup date is already in the history can have a version to look up.
    flagged_df = _deduplicate_per_load(raw_trips).withColumn(
        "day_is_stored", day.isin(*latest_by_day)
    )
    incoming_df = materialized(flagged_df, split_by="day_is_stored")
    existing_days_df = incoming_df.filter("day_is_stored").drop("day_is_stored")
    new_days_df = incoming_df.filter("NOT day_is_stored").drop("day_is_stored")
    revised_df = materialized(
        _changed_versions(_with_current_versions(existing_days_df, history))
    )
    changes_df = revised_df.drop("file_path").unionByName(
        _changed_versions(new_days_df)
    )
    closed_df = revised_df.filter(F.isnotnull("file_path"))
    table.merge(changes_df, key=[*RAW_TRIP_KEY, "version"], replaced=closed_df)


def _deduplicate_per_load(raw_trips: DataFrame) -> DataFrame:
    """Keep the row with the highest tracked values per trip and load, leaving ``version`` null."""
    df = valid_trips(raw_trips).select(
        *RAW_TRIP_KEY,
        F.lit(None).cast("int").alias("version"),
        *(F.round(name, 2).alias(name) for name in _AMOUNT_COLUMNS),
        "payment_type",
        F.col(LOAD_TIME).alias("valid_from"),
    )
    return deduplicate(
        df, [*RAW_TRIP_KEY, "valid_from"], [*map(F.desc_nulls_last, _TRACKED_COLUMNS)]
    )


def _with_current_versions(incoming_df: DataFrame, history: DataFrame) -> DataFrame:
    """Union incoming records (null ``file_path``) with the current versions of their trips."""
    keys = broadcast_if_small(incoming_df.select(*RAW_TRIP_KEY))
    current_df = join_null_safe(
        history.filter(F.isnull("valid_to")), keys, RAW_TRIP_KEY, "left_semi"
    )
    aligned_df = current_df.select(*incoming_df.columns, "file_path")
    return incoming_df.unionByName(aligned_df, allowMissingColumns=True)


def _changed_versions(df: DataFrame) -> DataFrame:
    """Return the versions to insert or close, given incoming records and their current versions."""
    by_trip = Window.partitionBy(*RAW_TRIP_KEY)
    by_time = by_trip.orderBy("valid_from")
    is_existing = F.isnotnull("version")
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    current_valid_from = F.max(F.when(is_existing, F.col("valid_from"))).over(by_trip)
    next_version = F.coalesce(
        F.first("version").over(by_time), F.lit(1)
    ) + F.row_number().over(by_time)
    versions = (
        df.withColumn(
            "is_new", F.coalesce(F.col("valid_from") > current_valid_from, F.lit(True))
        )
        .filter(is_existing | F.col("is_new"))
        .withColumn(
            "differs", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(by_time))
        )
        .filter("differs")
        .withColumns(
            {
                "version": next_version - 1,
                "valid_to": F.lead("valid_from").over(by_time),
            }
        )
    )
    changes_df = versions.filter(F.col("is_new") | F.isnotnull("valid_to")).drop(
        "is_new", "differs"
    )
    return changes_df.withColumn("pickup_datetime", from_epoch_micros(RAW_PICKUP))
