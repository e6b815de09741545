"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName


def deduplicate(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    flag: str | None = None,
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null key values compare as equal.

    Spark plans this filter as a window group limit that also runs before the shuffle, so even a hot
    key shuffles only one row per input partition.

    If ``flag`` is set, all rows are kept and a boolean column of that name marks the first. The
    group limit no longer applies, so rows are ranked within each input partition first, and only
    the top row from each is ranked across partitions.
    """

    def rank(*extra_keys: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_by, *extra_keys).orderBy(*order_by)
        )

    if flag is None:
        return (
            df.withColumn("__rank", rank()).filter(F.col("__rank") == 1).drop("__rank")
        )
    return (
        df.withColumn("__part", F.spark_partition_id())
        .withColumn("__lost_in", F.when(rank("__part") > 1, F.col("__part")))
        .withColumn(flag, F.isnull("__lost_in") & (rank("__lost_in") == 1))
        .drop("__part", "__lost_in")
    )
