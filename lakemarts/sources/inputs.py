"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakemarts import schemas
from lakemarts.folders import Location
from lakemarts.settings import BYTES_PER_BATCH
from lakemarts.sources.tables import loaded_since

_SUFFIX = ".parquet"


class InputTables(Mapping[str, DataFrame]):
    """The tables in a directory, keyed by name and optionally filtered by name ``prefixes``.

    Tables may be partitioned. Those declared in :data:`lakemarts.schemas.INPUT_SCHEMAS` are read
    with only their declared columns; for the rest, the schema is inferred from the files.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, prefixes: Sequence[str] = ("",)
    ) -> None:
        self.spark = spark
        self._folder = Location(spark, str(input_dir))
        self._prefixes = tuple(prefixes)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        matches_prefix = isinstance(name, str) and name.startswith(self._prefixes)
        return matches_prefix and Location(self.spark, self.path(name)).exists()

    def __iter__(self) -> Iterator[str]:
        entries = (
            name for name in self._folder.names() if name.startswith(self._prefixes)
        )
        return (
            name.removesuffix(_SUFFIX) for name in entries if name.endswith(_SUFFIX)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, name: str) -> str:
        """Return the table's URI."""
        return (self._folder / f"{name}{_SUFFIX}").uri

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read a table, optionally filtered to rows loaded at or after ``since``."""
        schema = schemas.INPUT_SCHEMAS.get(name)
        if not name.startswith(self._prefixes) or (schema is None and name not in self):
            raise KeyError(name)
        df = loaded_since(
            self.spark.read.load(self.path(name), "parquet", schema), since
        )
        return df if schema is None else df.select(*schema.names)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        schema = schemas.INPUT_SCHEMAS[name]
        return file_stream(self.spark, self.path(name), "parquet", schema).select(
            *schema.names
        )


def file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | None = None,
    any_depth: bool = False,
) -> DataFrame:
    """Stream rows from the files arriving under ``path``, which may also be a single file.

    ``any_depth`` enables recursive file lookup, which disables partition discovery.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=any_depth,
        maxBytesPerTrigger=BYTES_PER_BATCH.of(spark),
        # By default, Spark skips files that are a week older than the newest one.
        maxFileAge="36500d",
    )
    return reader.load(_to_stream_path(spark, path), file_format, schema)


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams need a directory or a glob."""
    if not Location(spark, path).is_file():
        return path
    directory, separator, name = literal_pattern(path).rpartition("/")
    return f"{directory}{separator}{{{name}}}"
