"""The Spark settings that lakemarts reads, and their defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import SparkSession

_OVERRIDE_LOCK = RLock()


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Directory for intermediate results. It must be accessible to all executors.
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Maximum measured size at which a lookup table is broadcast.
BROADCAST_LIMIT_BYTES = Setting("spark.lakemarts.broadcastLimitBytes", 64 * 1024 * 1024)
# Maximum input bytes per micro-batch when a stream processes a backlog; a larger file gets its own
# batch. This limits how much data a load caches and how much is reprocessed after a failure.
BYTES_PER_BATCH = Setting("spark.lakemarts.bytesPerBatch", 32 * 1024**3)
# Number of state store partitions for a streaming aggregation. Fixed when the job first starts.
STATE_PARTITIONS = Setting("spark.lakemarts.statePartitions", 8)


@contextmanager
def overridden(spark: SparkSession, changes: Mapping[str, str | int]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    with _OVERRIDE_LOCK:
        previous_values = {key: spark.conf.get(key, None) for key in changes}
        try:
            for key, value in changes.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
