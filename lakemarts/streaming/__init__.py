"""Structured Streaming jobs.

Each job starts a query and returns it. By default the query processes all available data and
stops; given a trigger interval ``every``, such as ``"1 minute"``, it keeps running. Checkpoints are
stored in the warehouse, so a restarted job resumes without losing or duplicating rows.
"""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakemarts.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the warehouse under ``name``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = warehouse.checkpoint(name)
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()


def load_id(warehouse: Warehouse, batch_id: int) -> str:
    """Return a load ID for the current micro-batch that is stable across replays.

    Batch IDs start at 0 in every checkpoint, so the query ID is included to keep load IDs unique.
    """
    query_id = warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_id:08d}"
