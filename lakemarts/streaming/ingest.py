"""Ingest incoming files into the raw tables exactly once."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakemarts.sources.feeds import Feed, with_load_timestamp
from lakemarts.sources.landing import LandingSource, LandingBatch
from lakemarts.sources.warehouse import Warehouse
from lakemarts.streaming import load_id, start


def ingest(
    warehouse: Warehouse, feed: Feed, source: LandingSource, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that loads incoming files with :func:`load_batch`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as caches:
            landing_batch = source.unpack(batch_df, feed, caches)
            load_batch(warehouse, feed, landing_batch, load_id(warehouse, batch_id))

    writer = with_load_timestamp(source.stream).writeStream.foreachBatch(process_batch)
    return start(writer, warehouse, f"{feed.raw_table}-{source.source_id}", every)


def load_batch(
    warehouse: Warehouse, feed: Feed, batch: LandingBatch, load_name: str
) -> None:
    """Append valid records to the raw table, quarantine the rejected ones, and log each file.

    The load history is written last, so it never reports uncommitted rows. Retrying with the same
    ``load_name`` is idempotent: it only completes the writes an interrupted attempt did not finish.
    """
    inspected_df = batch.inspected
    if inspected_df is not None:
        warehouse.loaded(feed.raw_table).append(feed.accepted(inspected_df), load_name)
        warehouse.loaded(feed.quarantine).append(feed.rejected(inspected_df), load_name)
    warehouse.loaded("load_history").append(
        feed.file_outcomes(inspected_df, batch.files), load_name
    )
