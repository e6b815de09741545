"""Plain Parquet tables with crash-safe writes.

Spark's overwrite modes delete before they write, so a job that fails midway loses the table. Here
data is first written to a staging directory and then renamed into place. A table's directory holds
exactly its current rows, so any Parquet reader can use it. Each table assumes a single writer at a
time and storage with atomic renames, which Spark's streaming checkpoints also require.
"""

import json
import logging
import time
import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lakemarts.folders import Location
from lakemarts.functions.clock import timestamp_ntz_literal
from lakemarts.operators.dedupe import deduplicate
from lakemarts.operators.joins import is_broadcastable, join_null_safe
from lakemarts.schemas import LOAD_TIME, require_columns
from lakemarts.session import persisted

logger = logging.getLogger(__name__)

LOAD_DATE = "load_date"
COMMIT_WAIT_SECONDS = 60

# The partition name that Spark and other engines use for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partition a table by the date column ``name``, derived by truncating ``time`` to ``grain``.

    Within a partition, rows are sorted by whichever ``cluster_by`` columns are present.
    """

    name: str
    time: str
    grain: Literal["day", "month"] = "day"
    cluster_by: tuple[str, ...] = ()

    def period(self) -> Column:
        """Return the expression for the partition column."""
        day = F.to_date(self.time)
        return day if self.grain == "day" else F.trunc(day, "month")


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with one directory per load, partitioned by ``load_date`` if it has a load time."""

    location: Location
    schema: StructType

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the rows idempotently, skipping the write if ``load_id`` already exists."""
        require_columns(df.schema, self.schema, self.location.uri)
        load_dir = self.location / f"load={load_id}"
        if load_dir.exists():
            return
        df = df.select(*self.schema.names)
        staging_dir = self.location / f"_{uuid.uuid4().hex}"
        if LOAD_TIME in df.columns:
            dated_df = df.withColumn(LOAD_DATE, F.to_date(LOAD_TIME))
            dated_df.write.partitionBy(LOAD_DATE).parquet(staging_dir.uri)
        else:
            df.write.parquet(staging_dir.uri)
        staging_dir.move_to(load_dir)
        logger.info("appended %s", load_dir.uri)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all committed loads, optionally filtered to rows loaded at or after ``since``."""
        spark = self.location.spark
        if not self.location.exists():
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return spark.range(0).select(*columns)
        df = spark.read.schema(self.schema).parquet(self.location.uri)
        return loaded_since(df, since).select(*self.schema.names)


def loaded_since(df: DataFrame, start: datetime | None) -> DataFrame:
    """Filter to rows loaded at or after ``start``, pruning load date partitions if present."""
    if start is None:
        return df
    if LOAD_DATE in df.columns:
        df = df.filter(F.col(LOAD_DATE) >= start.date())
    return df.filter(F.col(LOAD_TIME) >= timestamp_ntz_literal(start))


@dataclass(frozen=True)
class PublishedTable:
    """A table that supports full overwrites and upserts.

    New files are staged in the sibling directory ``_staged``; stale ones move to ``_replaced``.
    """

    location: Location
    partitioning: Partitioning | None = None

    def exists(self) -> bool:
        """Return whether the table has been published, after waiting for any pending commit."""
        deadline = time.monotonic() + COMMIT_WAIT_SECONDS
        while self._commit_note.exists():
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"a write to {self.location.uri} has stopped; run its job again"
                )
            time.sleep(0.1)
        return self.location.exists()

    def read(self) -> DataFrame:
        """Read the table's original columns. Filters on the partition column still prune files."""
        schema = self._schema()
        return self._scan(self.location, schema).select(*schema.names)

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's relative ``file_path``, valid until the next write."""
        relative_path = F.substring_index("_metadata.file_path", "/", -self._file_depth)
        return self.read().withColumn("file_path", relative_path)

    def read_newest_period(self) -> DataFrame:
        """Read only the latest day or month partition."""
        schema = self._schema()
        latest_partition = (
            max(self.location.names(), key=_parse_partition_date)
            if self.partitioning
            else ""
        )
        return self._scan(self.location, schema, [latest_partition]).select(
            *schema.names
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, regardless of the existing schema."""
        self.finish_commit()
        archive_moves = (
            [(self.location, self._beside("_replaced"))] if self.exists() else []
        )
        staging_dir = self._stage(self._gathered(df))
        if not staging_dir.names():
            # An empty partitioned table has no files, so it would lose its schema.
            placeholder = staging_dir / f"{self.partitioning.name}={_NULL_PARTITION}"
            df.limit(0).write.parquet(placeholder.uri)
        self._commit([*archive_moves, (staging_dir, self.location)])

    def merge(
        self,
        batch_df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[Column] = (),
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert a batch: insert new keys and replace all existing rows for matching keys.

        With ``order_by``, only the first row per key is kept, whether existing or new. The key
        must determine a row's partition. Only the batch's partitions are scanned, and only files
        containing a matching key are rewritten. A batch with different columns is rejected.

        If the caller has already found exactly the existing rows with the batch's keys through
        :meth:`read_with_files`, it can pass them as ``replaced`` to avoid repeating the lookup.
        """
        self.finish_commit()
        if order_by:
            batch_df = deduplicate(batch_df, key, order_by)
        if not self.exists():
            self.replace(batch_df)
            return
        schema = self._schema()
        require_columns(batch_df.schema, schema, self.location.uri)
        batch_dir = self._stage(self._gathered(batch_df.select(*schema.names)))
        stale_files, staging_dirs = self._reconcile(
            batch_dir, schema, key, order_by, replaced
        )
        self._commit(self._file_moves(stale_files, staging_dirs))
        for staging_dir in {batch_dir, *staging_dirs}:
            staging_dir.remove()

    def finish_commit(self) -> None:
        """Apply the commit manifest's pending renames. Only the single writer may call this."""
        manifest = self._commit_note
        root = self.location.parent
        if manifest.exists():
            for source, target in json.loads(manifest.read_text()):
                with suppress(FileExistsError):
                    (root / source).move_to(root / target)
            manifest.move_to(self._beside("_replaced"))

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been published at {self.location.uri}"
            )
        first_partition = self.location / self._periods(self.location)[0]
        return self.location.spark.read.parquet(first_partition.uri).schema

    def _periods(self, root: Location) -> list[str]:
        return root.names() if self.partitioning else [""]

    def _scan(
        self, root: Location, schema: StructType, subpaths: Sequence[str] = ("",)
    ) -> DataFrame:
        if self.partitioning:
            schema = StructType(
                [*schema, StructField(self.partitioning.name, DateType())]
            )
        reader = root.spark.read.schema(schema).option("basePath", root.uri)
        return reader.parquet(*((root / subpath).uri for subpath in subpaths))

    def _reconcile(
        self,
        batch_dir: Location,
        schema: StructType,
        key: Sequence[str],
        order_by: Sequence[Column],
        replaced: DataFrame | None,
    ) -> tuple[list[str], list[Location]]:
        """Return the existing files with matching keys and the staging directories to commit."""
        partitions = sorted(
            {*self._periods(batch_dir)} & {*self._periods(self.location)}
        )
        if not partitions:
            return [], [batch_dir]
        if replaced is None:
            batch_keys_df = self._scan(batch_dir, schema, partitions).select(*key)
            batch_keys_df = (
                F.broadcast(batch_keys_df)
                if is_broadcastable(batch_keys_df)
                else batch_keys_df.distinct()
            )
            existing_keys_df = self._scan(self.location, schema, partitions).select(
                *key, "_metadata.file_path"
            )
            replaced = join_null_safe(
                existing_keys_df, batch_keys_df, key, "left_semi"
            ).distinct()
        with persisted(replaced.select(*key, "file_path")) as matches_df:
            uris = matches_df.select("file_path").distinct().collect()
            stale_files = [
                unquote("/".join(uri.split("/")[-self._file_depth :]))
                for (uri,) in uris
            ]
            if not stale_files:
                return [], [batch_dir]
            existing_df, keys_df = self._scan(
                self.location, schema, stale_files
            ), matches_df.select(*key)
            if can_broadcast := is_broadcastable(keys_df):
                keys_df = F.broadcast(keys_df)
            if order_by:
                conflicting_df = join_null_safe(existing_df, keys_df, key, "left_semi")
                deduped_df = deduplicate(
                    conflicting_df.union(self._scan(batch_dir, schema)), key, order_by
                )
                batch_dir = self._stage(self._gathered(deduped_df))
            # A broadcast join preserves partitioning; after a shuffle the rows need rebalancing.
            unmatched_df = join_null_safe(existing_df, keys_df, key, "left_anti")
            return stale_files, [
                batch_dir,
                self._stage(
                    unmatched_df if can_broadcast else self._gathered(unmatched_df)
                ),
            ]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort by partition, avoiding small files but splitting large partitions."""
        if not (partitioning := self.partitioning):
            return df
        df = df.withColumn(partitioning.name, partitioning.period()).hint(
            "rebalance", partitioning.name
        )
        sort_columns = [
            name
            for name in (partitioning.name, *partitioning.cluster_by)
            if name in df.columns
        ]
        return df.sortWithinPartitions(*sort_columns)

    def _stage(self, df: DataFrame) -> Location:
        staging_dir = self._beside("_staged")
        df.write.parquet(
            staging_dir.uri, partitionBy=self.partitioning and self.partitioning.name
        )
        return staging_dir

    def _file_moves(
        self, stale_files: list[str], staging_dirs: list[Location]
    ) -> list[tuple]:
        archive_dir = self._beside("_replaced")
        existing_partitions = set(self._periods(self.location))
        moves = [(self.location / file, archive_dir / file) for file in stale_files]
        for staging_dir in staging_dirs:
            for partition in self._periods(staging_dir):
                source, target = staging_dir / partition, self.location / partition
                names = source.names() if partition in existing_partitions else [""]
                moves += [(source / name, target / name) for name in names]
                existing_partitions.add(partition)
        return moves

    def _commit(self, moves: list[tuple[Location, Location]]) -> None:
        """Record the renames in a manifest first, so the next job can finish them after a crash."""
        root = f"{self.location.parent.uri}/"
        relative_moves = [
            [location.uri.removeprefix(root) for location in move] for move in moves
        ]
        self._commit_note.create(json.dumps(relative_moves).encode())
        self.finish_commit()
        logger.info("published %s", self.location.uri)

    @property
    def _file_depth(self) -> int:
        return 2 if self.partitioning else 1

    @property
    def _commit_note(self) -> Location:
        return self.location.parent / "_staged" / f"{self.location.name}.json"

    def _beside(self, folder: str) -> Location:
        return (
            self.location.parent / folder / f"{self.location.name}-{uuid.uuid4().hex}"
        )


def _parse_partition_date(folder: str) -> list[int]:
    date_str = unquote(folder.partition("=")[2])
    return (
        []
        if date_str == _NULL_PARTITION
        else [int(part) for part in date_str.rsplit("-", 2)]
    )
