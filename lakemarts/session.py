"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lakemarts.folders import Location
from lakemarts.settings import CHECKPOINT_DIR_KEY, overridden

MAX_CONCURRENT_JOBS = 8
# Exceptions raised in Python when Spark fails to plan or run a job.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

Result = TypeVar("Result")


def build_session(
    app_name: str = "lakemarts", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with adaptive query execution, which the jobs rely on for skewed joins."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Recording the Python call site of every expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory that all executors can access and that lasts until the application ends.

    The directory is created under ``spark.checkpoint.dir``, or else the SparkContext's checkpoint
    directory. One of them must be set except in local mode, which falls back to the system
    temporary directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = Path(tempfile.gettempdir()).as_uri()
    return Location(spark, base_dir).temporary_child(f"lakemarts-{purpose}").uri


def materialized(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table that survives executor loss.

    If given, the boolean column ``split_by`` partitions the table, so filters on it benefit from
    partition pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    if split_by is None:
        rows.write.parquet(path)
    else:
        # Concurrent file writers let each task skip sorting by the partition column.
        with overridden(spark, {"spark.sql.maxConcurrentOutputFileWriters": 4}):
            rows.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(*jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(_inherit_job_group(job)) for job in jobs]
    return [future.result() for future in futures]


def _inherit_job_group(job: Callable[[], Result]) -> Callable[[], Result]:
    """Propagate Spark's thread-local properties so that cancelling the caller cancels the job."""
    return inheritable_thread_target(SparkSession.active())(job)
