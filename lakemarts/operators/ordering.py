"""Distributed row numbering and lag/lead over a global sort order.

An unpartitioned window, or one with a very large partition, sorts all of its rows on a single
executor. These operators use range partitioning instead and carry values across range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName
from lakemarts.functions.arithmetic import floor_divide
from lakemarts.session import materialized

ROWS_PER_BLOCK = 16_384


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. Ties are broken arbitrarily.

    The sorted partitions are materialized to scratch storage so that executor loss cannot change
    the numbering. Only one summary row per partition is collected to the driver.
    """
    # An explicit partition count keeps row counts balanced. Otherwise Spark coalesces partitions by
    # compressed size, which puts too many near-identical rows into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = materialized(
        # Use the input partition ID as the last range key to spread tied rows across partitions.
        df.withColumn("__origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, "__origin")
        .drop("__origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"__range": F.spark_partition_id(), "__id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("__range").agg(F.min("__id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_position = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_position - first_id
        next_position += row_count
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "__range")
    return sorted_df.withColumn(output_col, F.col("__id") + offset).drop(
        "__range", "__id"
    )


def with_lag_or_lead(
    df: DataFrame,
    value_col: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    *,
    group_by: Sequence[str] = (),
    following: bool = False,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``value_col`` from the previous (or following) row in each group, or null if none exists.

    Equivalent to ``lag`` (or ``lead``), but scales to groups of any size. Sorted rows are split
    into blocks that overlap by one row, so the block size bounds each window partition.
    """
    offset = 1 if following else -1
    position = F.col("__position")
    primary_block = floor_divide(position, rows_per_block)
    overlap_block = floor_divide(position - offset, rows_per_block)
    block_window = Window.partitionBy("__block", *group_by).orderBy(position)
    return (
        with_row_number(df, [*group_by, *order_by], "__position")
        .withColumn("__block", F.explode(F.sequence(primary_block, overlap_block)))
        .withColumn(output_col, F.lead(value_col, offset).over(block_window))
        .filter(F.col("__block") == primary_block)
        .drop("__position", "__block")
    )
