"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they support any location Spark can write to.
"""

import posixpath
import uuid
from dataclasses import dataclass
from functools import cache, cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# NUL is a safe separator because it cannot appear in a path.
_SEPARATOR = "\0"


@dataclass(frozen=True)
class Location:
    """A file or directory. Use ``location / name`` for a child; pass ``location.uri`` to Spark."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}") if name else self

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, posixpath.dirname(self.uri.rstrip("/")) or ".")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.uri.rstrip("/"))

    def full_uri(self) -> str:
        """Return the normalised, fully qualified URI."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names; empty if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid several Py4J calls per entry.
        statuses = self._file_system.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java("scala.Predef").genericWrapArray(paths).mkString(_SEPARATOR)
        )
        names = (posixpath.basename(path) for path in listing.split(_SEPARATOR) if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_through(self) -> None:
        """Read and discard the entire file, raising an error if any part is unreadable."""
        stream = self._file_system.open(self._path)
        try:
            stream.transferTo(self._java("java.io.OutputStream").nullOutputStream())
        finally:
            stream.close()

    def parquet_layout(self) -> str | None:
        """Return the Parquet schema as a string, or None if the footer cannot be read."""
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        try:
            footer = reader.readFooter(
                self.spark._jsc.hadoopConfiguration(), self._path
            )
        except (Py4JJavaError, PySparkException):
            return None
        return footer.getFileMetaData().getSchema().toString()

    def create(self, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this path recursively. Intended for working directories the running job created."""
        self._file_system.delete(self._path, True)

    def temporary_child(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(child._path)
        self._file_system.deleteOnExit(child._path)
        return child

    def _java(self, class_name: str):
        return _java_class(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)
