"""Read landed files as records tagged with their source file and row or line number."""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemarts import schemas
from lakemarts.folders import Location
from lakemarts.functions.clock import timestamp_ntz_literal
from lakemarts.operators.joins import broadcast_if_small
from lakemarts.schemas import LOAD_TIME
from lakemarts.session import SPARK_ERRORS, persisted, run_concurrently
from lakemarts.sources.feeds import TRIP_FEED, WEATHER_FEED, Feed, with_load_timestamp
from lakemarts.sources.inputs import InputTables, file_stream, literal_pattern

logger = logging.getLogger(__name__)

# Schema of Spark's binaryFile source. The content column is never selected, so no file is opened.
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

FileReader = Callable[[SparkSession, Sequence[str], ExitStack], DataFrame]


@dataclass(frozen=True)
class LandingBatch:
    """A micro-batch's ``inspected`` records (``None`` if no file was readable) and file listing.

    If ``files`` is omitted, the files are derived from the records' file metadata.
    """

    inspected: DataFrame | None
    files: DataFrame | None = None


def unpack_records(batch: DataFrame, feed: Feed, caches: ExitStack) -> LandingBatch:
    """Validate records that have file metadata and a load time, caching them for all sinks."""
    return LandingBatch(caches.enter_context(persisted(feed.inspect(batch))))


@dataclass(frozen=True)
class LandingSource:
    """A stream over ``path`` and the function to ``unpack`` its timestamped micro-batches."""

    path: str
    stream: DataFrame
    unpack: Callable[[DataFrame, Feed, ExitStack], LandingBatch] = unpack_records

    @property
    def source_id(self) -> str:
        """A short, stable hash of the path, used to name its checkpoint."""
        uri = Location(self.stream.sparkSession, self.path).full_uri()
        return hashlib.sha256(uri.encode()).hexdigest()[:16]


def trip_files(spark: SparkSession, landing_dir: str) -> LandingSource:
    """Create a source for Parquet trip files whose field types may differ from file to file.

    Fields are matched by name, case-insensitively, and missing fields are null.
    """
    unpack = partial(
        _read_listed_files, read=_read_records, layout_of=Location.parquet_layout
    )
    return LandingSource(landing_dir, _stream_file_listing(spark, landing_dir), unpack)


def weather_files(spark: SparkSession, landing_dir: str) -> LandingSource:
    """Create a source that reads weather text files line by line."""
    unpack = partial(
        _read_listed_files, read=_read_lines, layout_of=lambda file: "lines"
    )
    return LandingSource(landing_dir, _stream_file_listing(spark, landing_dir), unpack)


def landed_table(inputs: InputTables, name: str) -> LandingSource:
    """Create a source for a table that already has file metadata, such as ``landed_trips``."""
    return LandingSource(inputs.path(name), inputs.stream(name))


def read_trips_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw rows that loading these trip files would produce, without writing them.

    The files may have any schema, as long as they all share it.
    """
    return _preview_load(spark, path, _read_records, TRIP_FEED)


def read_weather_psv(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw rows that loading these weather files would produce, without writing them."""
    return _preview_load(spark, path, _read_lines, WEATHER_FEED)


def _preview_load(
    spark: SparkSession, path: str, read: FileReader, feed: Feed
) -> DataFrame:
    with ExitStack() as caches:
        return feed.accepted(
            feed.inspect(with_load_timestamp(read(spark, [path], caches)))
        )


def _stream_file_listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    files_df = file_stream(
        spark,
        landing_dir,
        "binaryFile",
        StructType.fromDDL(_LISTING_SCHEMA),
        any_depth=True,
    )
    return files_df.select("path", *_file_metadata_columns())


def _read_listed_files(
    listing: DataFrame,
    feed: Feed,
    caches: ExitStack,
    read: FileReader,
    layout_of: Callable[[Location], str | None],
) -> LandingBatch:
    """Read the listed files grouped by layout, skipping and flagging only the unreadable ones."""
    spark = listing.sparkSession
    listing = caches.enter_context(persisted(listing))
    listed_files = listing.select("path", LOAD_TIME).collect()
    layouts = run_concurrently(
        *(partial(layout_of, Location(spark, file.path)) for file in listed_files)
    )
    paths_by_layout = defaultdict(list)
    for file, layout in zip(listed_files, layouts):
        paths_by_layout[layout].append(file.path)
    unreadable_paths = paths_by_layout.pop(None, [])

    def read_skipping_corrupt(paths: list[str]) -> Iterator[DataFrame]:
        """Read the files, bisecting on failure, since corrupt data only surfaces when read."""
        try:
            with ExitStack() as attempt_caches:
                records_df = read(
                    spark, list(map(literal_pattern, paths)), attempt_caches
                )
                records_df = records_df.withColumn(
                    LOAD_TIME, timestamp_ntz_literal(listed_files[0][LOAD_TIME])
                )
                inspected_df = attempt_caches.enter_context(
                    persisted(feed.inspect(records_df))
                )
                inspected_df.count()
                caches.push(attempt_caches.pop_all())
        except SPARK_ERRORS as error:
            if not _is_file_read_error(error):
                raise
            if len(paths) == 1:
                unreadable_paths.extend(paths)
                return
            yield from read_skipping_corrupt(paths[: len(paths) // 2])
            yield from read_skipping_corrupt(paths[len(paths) // 2 :])
        else:
            yield inspected_df

    inspected_dfs = [
        df for paths in paths_by_layout.values() for df in read_skipping_corrupt(paths)
    ]
    for path in unreadable_paths:
        # A storage error, unlike corrupt content, raises here so that the batch can be retried.
        Location(spark, path).read_through()
        logger.error("cannot read %s", path)
    files_df = listing.withColumn(
        "is_unreadable", F.col("path").isin(unreadable_paths)
    ).drop("path")
    return LandingBatch(
        reduce(DataFrame.unionByName, inspected_dfs) if inspected_dfs else None,
        files_df,
    )


def _is_file_read_error(error: Exception) -> bool:
    is_type_error = isinstance(error, PySparkException) and "TYPE" in (
        error.getCondition() or ""
    )
    return is_type_error or "FAILED_READ_FILE" in str(error)


def _read_records(
    spark: SparkSession, paths: Sequence[str], _caches: ExitStack
) -> DataFrame:
    df = spark.read.parquet(*paths)
    trip_columns = [
        name for name in df.columns if name.lower() in schemas.TRIP_FIELDS.names
    ]
    row_no = (F.col("_metadata.row_index") + 1).alias("row_no")
    return df.select(*_file_metadata_columns(), row_no, *trip_columns)


def _read_lines(
    spark: SparkSession, paths: Sequence[str], caches: ExitStack
) -> DataFrame:
    """Read text files with 1-based line numbers, even when a large file is split across tasks.

    A task always reads a block from start to end, so IDs within a block are consecutive and stable
    across retries. Only the per-block line counts are shuffled, never the lines themselves.
    """
    lines_df = spark.read.text(list(paths)).select(
        *_file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("id"),
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = cumulative_lines - F.col("lines") + 1 - F.col("first_id")
    offsets_df = blocks_df.select("file_name", "block", offset.alias("shift"))
    offsets_df = caches.enter_context(persisted(offsets_df))
    return (
        lines_df.join(broadcast_if_small(offsets_df), ["file_name", "block"])
        .withColumn("line_no", F.col("id") + F.col("shift"))
        .drop("block", "id", "shift")
    )


def _file_metadata_columns() -> list[Column]:
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return [
        F.col("_metadata.file_path").alias("file_name"),
        modified_at.alias("file_last_modified"),
    ]
