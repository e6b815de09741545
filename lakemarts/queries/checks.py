"""Read-only data quality checks for the trip, weather and mart tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.analytics.deliveries import diff_redelivered_trips
from lakemarts.models.pickups import pickup_date, pickup_zone
from lakemarts.models.trips import CARD, CASH, PAYMENT_TYPES
from lakemarts.models.weather import PLAUSIBLE_TEMP_RANGE_F, STATION_HOUR_KEY
from lakemarts.operators.counted import count_rows
from lakemarts.plans import suites
from lakemarts.plans.views import MartViews
from lakemarts.quality import comparisons, groups, rows, sequences
from lakemarts.quality.report import (
    Check,
    list_violations,
    quality_report,
    compute_check_counts,
)
from lakemarts.queries import REPORT_TIME
from lakemarts.schemas import LOAD_TIME, RAW_TRIP_KEY
from lakemarts.session import materialized
from lakemarts.sources.inputs import InputTables

FORBIDDEN_RATE_CODES = (0, 6, 99)
NO_SERVICE_ZONE = "N/A"


def trip_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip checks and report the failure count for each."""
    views = MartViews.over(spark, data_dir)
    checks = suites.TRIP_CHECKS
    trips = views.valid_trips
    trip_tables = ("stg_trips", "fct_trips")
    # Count once by day and zone, and reuse the result for both trip tables and the daily aggregate.
    trip_table_checks = [check for check in checks if check.table in trip_tables]
    counts_df = materialized(
        compute_check_counts(
            trips, trip_table_checks, by=[pickup_date(trips), pickup_zone()]
        )
    )
    zone_days = counts_df.groupBy("trip_date", "zone_id").agg(
        count_rows(counts_df).alias("trip_count")
    )
    tables = {
        "dim_pickup_zones": views.zone_labels,
        "agg_daily_revenue_by_zone": zone_days,
    }
    tables |= dict.fromkeys(trip_tables, trips)
    return quality_report(
        spark, tables, checks, tallies=dict.fromkeys(trip_tables, counts_df)
    )


def weather_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather checks and report the failure count for each."""
    views = MartViews.over(spark, data_dir).sharing("stg_weather")
    return quality_report(spark, views, suites.WEATHER_CHECKS)


def derived_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cross-domain mart checks and report the failure count for each."""
    views = MartViews.over(spark, data_dir).sharing("fct_weather_hourly", "zone_days")
    tables = {
        "mart_trip_demand_weather": views.zone_day_weather,
        "mart_hourly_demand_vs_temperature": views.mart_hourly_demand_vs_temperature,
        "mart_trip_weather_detail": views.counted_trip_weather,
    }
    return quality_report(spark, tables, suites.DERIVED_CHECKS)


def check_with_thresholds(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[Check] = suites.TRIP_PLAUSIBILITY_CHECKS,
) -> DataFrame:
    """Run plausibility checks, each with a row filter and warning or error thresholds."""
    report = quality_report(spark, MartViews.over(spark, data_dir), checks)
    return report.select("check_name", "failures", "status")


def check_trip_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip and failed row-level check."""
    views = MartViews.over(spark, data_dir)
    return list_violations(views, suites.RAW_TRIP_ROW_CHECKS, RAW_TRIP_KEY)


def check_duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip IDs shared by duplicate records, refunds or corrections."""
    return groups.unique(MartViews.over(spark, data_dir).valid_trips, "trip_id")


def check_unknown_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown payment codes with their trip counts."""
    trips = MartViews.over(spark, data_dir).valid_trips
    return rows.accepted_values(trips, "payment_type", PAYMENT_TYPES)


def check_forbidden_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forbidden rate codes found in trips."""
    trips = MartViews.over(spark, data_dir).valid_trips
    return rows.not_accepted_values(trips, "rate_code_id", FORBIDDEN_RATE_CODES)


def check_fee_never_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors and days for which the congestion fee is always null."""
    trips = MartViews.over(spark, data_dir).valid_trips
    group_keys = ["vendor_id", pickup_date(trips)]
    return groups.at_least_one(trips, "cbd_congestion_fee", group_keys).drop(
        "n_records"
    )


def check_passenger_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors and days for which fewer than 90% of trips have a passenger count."""
    trips = MartViews.over(spark, data_dir).valid_trips
    group_keys = ["vendor_id", pickup_date(trips)]
    return groups.not_null_proportion(
        trips, "passenger_count", at_least=0.9, group_by=group_keys
    )


def check_zone_recency(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return pickup zones whose latest trip is more than seven days old."""
    trips = MartViews.over(spark, data_dir).valid_trips
    return groups.recency(
        trips, "pickup_datetime", "day", 7, now, group_by=[pickup_zone()]
    )


def check_card_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card trips whose drop-off location matches no zone with a valid service area."""
    views = MartViews.over(spark, data_dir)
    unmatched_df = comparisons.relationships_where(
        views.valid_trips,
        "dolocationid",
        views.zone_labels,
        "zone_id",
        from_condition=F.col("payment_type") == CARD,
        to_condition=F.col("service_zone") != NO_SERVICE_ZONE,
    )
    return unmatched_df.select(*RAW_TRIP_KEY, "dolocationid")


def check_fewer_cash_than_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cash and card trip counts per zone and day, expecting fewer cash trips."""
    trips = MartViews.over(spark, data_dir).valid_trips
    payments = trips.select(pickup_date(trips), pickup_zone(), "payment_type")
    cash_df, card_df = (
        payments.filter(F.col("payment_type") == code) for code in (CASH, CARD)
    )
    return comparisons.fewer_rows_than(cash_df, card_df, ["trip_date", "zone_id"])


def check_resent_trips_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the first and latest deliveries of each trip, rounding amounts to the cent."""
    raw_trips = InputTables(spark, data_dir)["raw_trips"]
    return diff_redelivered_trips(
        raw_trips, ["payment_type", "tip_amount", "total_amount"], precision=2
    )


def check_load_ranges_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads whose pickup range overlaps the next, causing incremental runs to miss trips."""
    loads = MartViews.over(spark, data_dir).valid_trips.groupBy(LOAD_TIME)
    pickup_ranges = loads.agg(
        F.min("pickup_datetime").alias("earliest"),
        F.max("pickup_datetime").alias("latest"),
    )
    return sequences.mutually_exclusive_ranges(
        pickup_ranges, "earliest", "latest", zero_length_range_allowed=True
    )


def check_trip_id_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip IDs affected by weather join fan-out, with row counts before and after."""
    views = MartViews.over(spark, data_dir).sharing("fct_weather_hourly")
    return comparisons.cardinality_equality(
        views.valid_trips, "trip_id", views.counted_trip_weather, "trip_id"
    )


def check_equal_zone_rowcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per pickup zone between the fact table and the trip-level mart."""
    views = MartViews.over(spark, data_dir).sharing("fct_weather_hourly")
    fact_df = views.valid_trips.select("*", pickup_zone())
    mart_df = views.counted_trip_weather.select("*", pickup_zone())
    return comparisons.equal_rowcount(fact_df, mart_df, ["zone_id"])


def check_missing_mart_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days within the main mart's date range that are missing trips, weather or both."""
    return sequences.missing_dates(
        MartViews.over(spark, data_dir).zone_day_weather, "trip_date"
    )


def check_blank_sky_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw weather rows whose sky condition is empty or contains only spaces."""
    blank_df = rows.not_empty_string(
        InputTables(spark, data_dir)["raw_weather"], "sky_condition"
    )
    return blank_df.select("station", "date", "sky_condition", LOAD_TIME)


def check_implausible_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from any station with a temperature outside the plausible range."""
    readings = MartViews.over(spark, data_dir).all_readings
    out_of_range_df = rows.accepted_range(
        readings, "temperature_f", *PLAUSIBLE_TEMP_RANGE_F
    )
    return out_of_range_df.select(
        "station_id", "observation_timestamp", "temperature_f"
    )


def check_duplicate_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate station-hour keys, which cause fan-out when joining on the hour."""
    readings = MartViews.over(spark, data_dir).all_readings
    return groups.unique_combination_of_columns(readings, STATION_HOUR_KEY)


def check_stuck_thermometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations and days for which the temperature is constant."""
    readings = MartViews.over(spark, data_dir).all_readings
    group_keys = [
        "station_id",
        F.to_date("observation_timestamp").alias("weather_date"),
    ]
    return groups.not_constant(readings, "temperature_f", group_keys).drop(
        "constant_value"
    )


def check_hourly_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicates in each station's hourly readings."""
    readings = MartViews.over(spark, data_dir).all_readings
    return sequences.sequential_values(
        readings, "observation_hour", datepart="hour", group_by=["station_id"]
    )
