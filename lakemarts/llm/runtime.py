"""Session utilities for the corpus operators: worker setup, scratch tables and partitioning."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakemarts.folders import Location
from lakemarts.session import materialized, create_scratch_dir
from lakemarts.settings import overridden

_PACKAGE = "lakemarts"
_ARCHIVE = f"{_PACKAGE}-workers.zip"
_DEFAULT_SPARK_CONF = {
    # Spark sizes Arrow batches primarily by row count, but a single row can hold an entire book.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.python.filterPushdown.enabled": "true",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_WORKER_CACHES = []


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once and apply defaults for unset Spark configs."""
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    sc = spark.sparkContext
    if any(path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_modules(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, module.read_bytes())
    target = Location(spark, create_scratch_dir(spark, "code")) / _ARCHIVE
    target.create(buffer.getvalue())
    sc.addPyFile(target.full_uri())


def kept_by_worker(build: Callable) -> Callable:
    """Cache a function's latest result across tasks, until :func:`release_worker_memory` runs."""
    _WORKER_CACHES.append(lru_cache(maxsize=1)(build))
    return _WORKER_CACHES[-1]


def release_worker_memory() -> None:
    """Clear caches and release unused Arrow memory, since Spark reuses workers across jobs."""
    for cache in _WORKER_CACHES:
        cache.cache_clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialized(df)


def block_count(spark: SparkSession, total_size: int | None, block_size: int) -> int:
    """Return the number of blocks of at most ``block_size`` to use, with at least one per core."""
    return max(
        math.ceil((total_size or 0) / block_size), spark.sparkContext.defaultParallelism
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops Spark from coalescing small but expensive partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_blocks_round_robin(
    df: DataFrame, block_col: str, num_blocks: int
) -> DataFrame:
    """Repartition by block id. Unlike hash partitioning, this spreads blocks evenly over tasks."""
    return df.repartitionById(
        min(num_blocks, shuffle_partitions(df.sparkSession)), block_col
    )


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
