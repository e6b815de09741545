"""Load strategies for ``fct_trips``: full refresh, batch upsert and incremental load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions.clock import to_epoch_micros
from lakemarts.models.trips import fct_trips
from lakemarts.schemas import FCT_TRIPS, RAW_PICKUP, require_columns
from lakemarts.sources.warehouse import Warehouse

TABLE = "fct_trips"


def rebuild_trip_facts(warehouse: Warehouse, raw_trips: DataFrame) -> None:
    """Rebuild the table from all raw trips, recovering any that incremental loads missed."""
    warehouse.published(TABLE).replace(fct_trips(raw_trips))


def merge_trip_facts(warehouse: Warehouse, raw_batch: DataFrame) -> None:
    """Upsert a batch of raw trips into the fact table by ``trip_id``."""
    warehouse.published(TABLE).merge(fct_trips(raw_batch), key=["trip_id"])


def load_new_trip_facts(warehouse: Warehouse, raw_trips: DataFrame) -> None:
    """Upsert the trips picked up after the latest stored pickup, or all trips on the first run.

    Late-arriving trips at or before this high watermark are missed, and a single pickup far in the
    future blocks all further loads. :func:`rebuild_trip_facts` recovers the trips in both cases.
    """
    table = warehouse.published(TABLE)
    table.finish_commit()
    if table.exists():
        latest_day_df = table.read_newest_period()
        require_columns(FCT_TRIPS, latest_day_df.schema, TABLE)
        raw_trips = incremental_rows(raw_trips, latest_day_df)
    merge_trip_facts(warehouse, raw_trips)


def incremental_rows(raw_trips: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the raw trips picked up strictly after the latest pickup in ``existing_df``.

    The watermark is a literal filter on the raw column, so predicate pushdown skips older Parquet
    row groups.
    """
    (watermark,) = existing_df.agg(to_epoch_micros(F.max("pickup_datetime"))).first()
    return (
        raw_trips
        if watermark is None
        else raw_trips.filter(F.col(RAW_PICKUP) > watermark)
    )
