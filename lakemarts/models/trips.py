"""Trips domain models: transform raw trip records into a fact table and daily revenue by zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts import schemas
from lakemarts.functions.clock import from_epoch_micros, count_minute_boundaries
from lakemarts.functions.keys import surrogate_key
from lakemarts.models.pickups import (
    aggregate_by_day,
    aggregate_by_hour,
    pickup_date,
    pickup_hour_number,
    pickup_zone,
)
from lakemarts.operators.columns import nullcheck_table
from lakemarts.operators.dedupe import deduplicate
from lakemarts.schemas import LOAD_TIME, RAW_DROPOFF, RAW_PICKUP, RAW_TRIP_KEY

# Payment type codes, from 1: card, cash, no charge, dispute, unknown, voided.
PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)
CARD = 1
CASH = 2

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# Maps raw column names to staging column names.
STAGING_RENAMES = {
    "vendorid": "vendor_id",
    RAW_PICKUP: "pickup_datetime",
    RAW_DROPOFF: "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

_SUBTOTAL_TRIPS = "_subtotal_trips"


def valid_trips(raw: DataFrame) -> DataFrame:
    """Keep rows with both times present and dropoff after pickup. Does not deduplicate."""
    return raw.filter(F.col(RAW_DROPOFF) > F.col(RAW_PICKUP))


def with_staging_columns(raw: DataFrame, null_placeholder: str = "") -> DataFrame:
    """Filter to valid trips and add the staging columns alongside the raw ones.

    ``trip_id`` is a surrogate key over the vendor, pickup time and dropoff time. Duplicates,
    refunds and corrections of a trip share it, and are all kept for the data quality checks to
    detect. ``trip_duration_minutes`` counts the minute boundaries that a trip crosses. A null
    vendor is hashed as ``null_placeholder``.
    """
    staging_cols = {
        name: (
            from_epoch_micros(source)
            if source in (RAW_PICKUP, RAW_DROPOFF)
            else F.col(source)
        )
        for source, name in STAGING_RENAMES.items()
    }
    staging_cols["trip_id"] = surrogate_key(RAW_TRIP_KEY, null_placeholder)
    staging_cols["trip_duration_minutes"] = count_minute_boundaries(
        RAW_PICKUP, RAW_DROPOFF
    )
    return valid_trips(raw).withColumns(staging_cols)


def stg_trips(raw: DataFrame, null_placeholder: str = "") -> DataFrame:
    """Stage valid trips with typed timestamps, renamed columns and a surrogate ``trip_id``."""
    columns = [STAGING_RENAMES.get(name, name) for name in schemas.RAW_TRIPS.names]
    return with_staging_columns(raw, null_placeholder).select("trip_id", *columns)


def fct_trips(raw: DataFrame) -> DataFrame:
    """Build the published trips fact table, including trip duration."""
    return with_staging_columns(raw).select(*schemas.FCT_TRIPS.names)


def latest_deliveries(
    raw: DataFrame, among: str = "true", flag: str | None = None
) -> DataFrame:
    """Deduplicate valid raw trips by latest load time, breaking ties by highest total amount.

    This drops exact duplicates, refunds and versions superseded by a later load. Only rows matching
    the ``among`` filter are eligible. If ``flag`` is set, all rows are kept and a boolean column of
    that name marks the selected ones.
    """
    order_by = [F.desc(LOAD_TIME), F.desc_nulls_last("total_amount")]
    if flag is None:
        return deduplicate(valid_trips(raw).filter(among), RAW_TRIP_KEY, order_by)
    is_eligible = F.coalesce(
        (F.col(RAW_DROPOFF) > F.col(RAW_PICKUP)) & F.expr(among), F.lit(False)
    )
    # Reverse the key: sorts are fastest with a high-cardinality first column, which vendor is not.
    ranked = deduplicate(raw, [*reversed(RAW_TRIP_KEY), is_eligible], order_by, flag)
    return ranked.withColumn(flag, F.col(flag) & is_eligible)


def zone_labels(taxi_zones: DataFrame) -> DataFrame:
    """Return each zone's borough, name and service area, unchanged from the source."""
    renamed = taxi_zones.withColumnRenamed("locationid", "zone_id")
    return renamed.select(*schemas.DIM_PICKUP_ZONES.names)


def dim_pickup_zones(taxi_zones: DataFrame) -> DataFrame:
    """Build the zone dimension from :func:`zone_labels`, replacing empty labels with null."""
    return nullcheck_table(zone_labels(taxi_zones))


def tip_rate() -> Column:
    """Return the tip as a fraction of the fare, or null if the fare is not positive."""
    fare = F.col("fare_amount")
    return F.when(fare > 0, F.col("tip_amount") / fare)


def compute_subtotals(trips: DataFrame) -> DataFrame:
    """Compute sums and counts by pickup day and zone, and by hour (``is_hourly``), in one pass.

    The daily rows can replace trip-level input to :func:`zone_day_totals`, and the hourly rows can
    replace it in :func:`hourly_demand`.
    """
    avg_cols = ("fare_amount", "tip_amount", "trip_distance", "trip_duration_minutes")
    daily_keys = ["day", "pickup_location_id"]
    hourly_keys = ["hour"]
    keyed_trips = trips.withColumns(
        {"day": pickup_date(trips), "hour": pickup_hour_number(trips)}
    )
    return keyed_trips.groupingSets(
        [daily_keys, hourly_keys], *daily_keys, *hourly_keys
    ).agg(
        (F.grouping("hour") == 0).alias("is_hourly"),
        F.min("pickup_datetime").alias("pickup_datetime"),
        F.count("*").alias(_SUBTOTAL_TRIPS),
        F.sum("total_amount").alias("total_amount"),
        *(F.sum(F.col(name).cast("double")).alias(f"{name}_sum") for name in avg_cols),
        *(F.count(name).alias(f"{name}_count") for name in avg_cols),
    )


def zone_day_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and averages by pickup day and zone ID. Supports streaming."""
    return aggregate_by_day(
        trips,
        _trip_count(trips).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        _mean(trips, "fare_amount").alias("avg_fare"),
        _mean(trips, "tip_amount").alias("avg_tip"),
        _mean(trips, "trip_distance").alias("avg_distance_miles"),
        _mean(trips, "trip_duration_minutes").alias("avg_duration_minutes"),
        by=[pickup_zone()],
    )


def with_zone_labels(daily_totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join zone labels onto :func:`zone_day_totals`. Unmatched zones get null labels."""
    joined = daily_totals.join(
        zones.withColumnRenamed("zone", "zone_name"), "zone_id", "left"
    )
    return joined.select(*schemas.AGG_DAILY_REVENUE_BY_ZONE.names)


def agg_daily_revenue_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate daily trip count and revenue by pickup zone.

    Labels are joined after the aggregation, so the join sees one row per zone and day and is not
    skewed by busy zones.
    """
    return with_zone_labels(zone_day_totals(trips), zones)


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate city-wide trip count and average fare and distance by hour. Supports streaming."""
    return aggregate_by_hour(
        trips,
        _trip_count(trips).alias("trip_count"),
        _mean(trips, "fare_amount").alias("avg_fare"),
        _mean(trips, "trip_distance").alias("avg_distance_miles"),
    )


def _trip_count(trips: DataFrame) -> Column:
    """Build a trip count aggregate over trip-level rows or :func:`compute_subtotals` output."""
    return F.sum(_SUBTOTAL_TRIPS) if _SUBTOTAL_TRIPS in trips.columns else F.count("*")


def _mean(trips: DataFrame, column: str) -> Column:
    """Build a column average over trip-level rows or :func:`compute_subtotals` output."""
    if _SUBTOTAL_TRIPS in trips.columns:
        return F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))
    return F.avg(column)
