"""Live tables, updated incrementally as raw rows arrive.

Trips and readings can arrive weeks late and must still be counted, so no job sets a watermark.
Aggregation state grows with the number of time buckets and zones, not with the number of trips.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakemarts import schemas
from lakemarts.models import derived, trips, weather
from lakemarts.settings import STATE_PARTITIONS, overridden
from lakemarts.sources import Tables
from lakemarts.sources.warehouse import Warehouse
from lakemarts.streaming import load_id, start

HOURLY_DEMAND = "live_hourly_demand"
DAILY_REVENUE = "live_daily_revenue_by_zone"
STATION_HOURS = "live_station_hours"
TRIP_WEATHER = "live_trip_weather"
TABLES = (HOURLY_DEMAND, DAILY_REVENUE, STATION_HOURS, TRIP_WEATHER)


def maintain_hourly_demand(
    warehouse: Warehouse, raw_trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert trip volume, fare and distance per clock hour into ``live_hourly_demand``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.published(HOURLY_DEMAND).merge(batch_df, key=["trip_hour"])

    hourly_df = trips.hourly_demand(trips.with_staging_columns(raw_trips))
    return _start_aggregation(hourly_df, upsert_batch, warehouse, HOURLY_DEMAND, every)


def maintain_daily_zone_revenue(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    lookups: Tables,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert changed daily zone totals into ``live_daily_revenue_by_zone``.

    Each batch contains full totals rather than increments, so the merge is idempotent. Zone labels
    come from the ``taxi_zones`` table in ``lookups`` at the time the batch runs.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        labelled_df = trips.with_zone_labels(
            batch_df, trips.zone_labels(lookups["taxi_zones"])
        )
        warehouse.published(DAILY_REVENUE).merge(
            labelled_df, key=["trip_date", "zone_id"]
        )

    daily_totals_df = trips.zone_day_totals(trips.with_staging_columns(raw_trips))
    return _start_aggregation(
        daily_totals_df, upsert_batch, warehouse, DAILY_REVENUE, every
    )


def maintain_station_hours(
    warehouse: Warehouse, raw_weather: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest reading for each station and hour into ``live_station_hours``.

    The target table is the only state. Each batch is deduplicated against it, so the result does
    not depend on the order in which readings arrive.
    """
    tie_breakers = ("temperature_f", "precipitation_in", "wind_speed_mph")
    newest_first = weather.latest_reading_order(*tie_breakers)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.published(STATION_HOURS).merge(
            batch_df, weather.STATION_HOUR_KEY, newest_first
        )

    readings_df = weather.all_readings(raw_weather).select(
        *schemas.LIVE_STATION_HOURS.names
    )
    return start(
        readings_df.writeStream.foreachBatch(upsert_batch),
        warehouse,
        STATION_HOURS,
        every,
    )


def tag_trips_with_weather(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    lookups: Tables,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich incoming trips with pickup-hour weather and append them to ``live_trip_weather``.

    Each batch re-reads ``fct_weather_hourly`` from ``lookups``. A trip that arrives before its
    hour's readings are published gets null weather and is not backfilled.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = derived.with_hourly_weather(
            batch_df, lookups["fct_weather_hourly"]
        )
        output_df = enriched_df.select(*schemas.LIVE_TRIP_WEATHER.names)
        warehouse.loaded(TRIP_WEATHER).append(output_df, load_id(warehouse, batch_id))

    # Prune columns on the stream: projections inside foreachBatch are not pushed down to the scan.
    trip_columns = [
        name for name in schemas.LIVE_TRIP_WEATHER.names if name in raw_trips.columns
    ]
    trips_df = trips.valid_trips(raw_trips).select(*trip_columns)
    return start(
        trips_df.writeStream.foreachBatch(append_batch), warehouse, TRIP_WEATHER, every
    )


def _start_aggregation(
    totals_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's changed totals to ``write_batch``.

    A stream keeps one state store per shuffle partition configured at startup. The thousands of
    partitions that suit the batch jobs would add too much overhead for this small state.
    """
    spark = totals_df.sparkSession
    writer = totals_df.writeStream.outputMode("update").foreachBatch(write_batch)
    with overridden(
        spark, {"spark.sql.shuffle.partitions": STATE_PARTITIONS.of(spark)}
    ):
        return start(writer, warehouse, name, every)
