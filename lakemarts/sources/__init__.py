"""Table storage and readers for landed files and input tables."""

from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a dict, an input directory or a warehouse."""

    def __getitem__(self, name: str, /) -> DataFrame: ...
