"""Measure the impact of late-arriving and redelivered trips on the published metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions.clock import timestamp_ntz_literal
from lakemarts.models.derived import with_hourly_weather
from lakemarts.models.pickups import pickup_date
from lakemarts.models.trips import latest_deliveries, valid_trips
from lakemarts.models.weather import latest_reading_order
from lakemarts.operators.dedupe import deduplicate
from lakemarts.operators.joins import broadcast_if_small, join_null_safe
from lakemarts.quality.comparisons import equality
from lakemarts.schemas import LOAD_TIME, RAW_PICKUP, RAW_TRIP_KEY
from lakemarts.session import materialized


def late_trip_audit(raw_trips: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Report trips and revenue that incremental runs miss versus a full refresh, by pickup date.

    Runs occur at ``run_times``, each reading the data loaded before it, plus one final run. Each
    run sets a high watermark at the latest pickup it read, so a trip is missed if it is loaded
    after a run with a pickup at or before that watermark. The audit does not build the fact table.
    """
    if not run_times:
        raise ValueError("the audit needs the time of at least one earlier run")
    trips = valid_trips(raw_trips)
    pickup = F.col(RAW_PICKUP)
    loaded_before_run = [
        F.col(LOAD_TIME) < timestamp_ntz_literal(time) for time in run_times
    ]
    watermarks = trips.agg(
        *(F.max(F.when(is_loaded, pickup)) for is_loaded in loaded_before_run)
    ).first()
    is_missed = F.lit(False)
    for is_loaded, watermark in zip(loaded_before_run, watermarks):
        if watermark is not None:
            is_missed |= ~is_loaded & (pickup <= watermark)
    daily = trips.groupBy(pickup_date(trips)).agg(
        F.count("*").alias("all_trips"),
        F.count_if(is_missed).alias("missed_trips"),
        F.sum(F.when(is_missed, F.col("total_amount"))).alias("missed_revenue"),
    )
    return daily.filter(F.col("missed_trips") > 0)


def diff_redelivered_trips(
    raw_trips: DataFrame, columns: Sequence[str], precision: int = 2
) -> DataFrame:
    """Return differences in ``columns`` between the first and latest delivery of each trip.

    Only redelivered trips are compared, since a trip that appears in one load cannot have changed.
    """
    trips = valid_trips(raw_trips).select(*RAW_TRIP_KEY, *columns, LOAD_TIME)
    loads = trips.groupBy(*RAW_TRIP_KEY).agg(
        F.min(LOAD_TIME).alias("first_load"), F.max(LOAD_TIME).alias("latest_load")
    )
    redelivered_keys = broadcast_if_small(
        materialized(loads.filter("first_load < latest_load"))
    )
    redelivered = materialized(
        join_null_safe(trips, redelivered_keys, RAW_TRIP_KEY, "inner")
    )
    return equality(
        redelivered.filter(F.col(LOAD_TIME) == F.col("first_load")),
        redelivered.filter(F.col(LOAD_TIME) == F.col("latest_load")),
        compare_columns=[*RAW_TRIP_KEY, *columns],
        precision=precision,
    )


def deduplicated_weather_revenue(
    raw_trips: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate daily trips and revenue by pickup-hour weather, deduplicating trips and readings.

    The marts count every delivery of a trip once per reading in its hour. This instead keeps each
    trip's latest delivery and, for each hour, the latest of the station's staged ``readings``.
    """
    trips = latest_deliveries(raw_trips)
    newest_first = latest_reading_order("precipitation_in", "temperature_f")
    weather = deduplicate(readings, ["observation_hour"], newest_first)
    return (
        with_hourly_weather(trips, weather)
        .groupBy(pickup_date(trips), "weather_category")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
