"""Export a table as ordered, contiguous chunks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName
from lakemarts.functions.arithmetic import floor_divide
from lakemarts.operators.ordering import with_row_number
from lakemarts.sources.csv_files import CSV_DIALECT

FORMAT_OPTIONS = {"parquet": {"compression": "snappy"}, "csv": CSV_DIALECT}


def export_chunks(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    path: str,
    *,
    file_format: str = "parquet",
    chunks: int = 4,
    only: int | None = None,
) -> DataFrame:
    """Write the ordered rows to ``path/chunk=1``, ``path/chunk=2`` and so on, and read them back.

    Each chunk holds the next ``max(1, row_count // chunks)`` rows and the last holds all remaining
    rows, so ten rows in four chunks give 2, 2, 2 and 4. Each chunk is written by multiple tasks,
    and every file is sorted. Set ``only`` to write a single chunk. ``path`` must not exist yet.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {list(FORMAT_OPTIONS)}, got {file_format!r}"
        )
    if chunks < 1:
        raise ValueError(f"there must be at least one chunk, got {chunks}")
    if only is not None and not 1 <= only <= chunks:
        raise ValueError(f"there is no chunk {only} among {chunks}")

    numbered_df = with_row_number(df, order_by, "__position")
    chunk_size = max(1, numbered_df.count() // chunks)
    chunk_number = F.least(
        floor_divide(F.col("__position") - 1, chunk_size) + 1, F.lit(chunks)
    )
    chunked_df = numbered_df.withColumn("chunk", chunk_number.cast("int"))
    if only is not None:
        chunked_df = chunked_df.filter(F.col("chunk") == only)
    output_df = chunked_df.sortWithinPartitions("chunk", "__position").drop(
        "__position"
    )

    options = FORMAT_OPTIONS[file_format]
    output_df.write.save(path, file_format, partitionBy="chunk", **options)
    # A null marker that never occurs in the data lets the CSV reader distinguish "" from null.
    return df.sparkSession.read.load(
        path, file_format, output_df.schema, nullValue="\0", **options
    )
