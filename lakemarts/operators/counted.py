"""Weighted tables, in which each row represents ``_copies`` identical rows.

Weights can represent join fan-out without materializing the duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMN = "_copies"

_COPIES_PER_ARRAY = 65_536


def copies(df: DataFrame) -> Column:
    """Return each row's weight as ``_copies``, defaulting to 1 for an unweighted table."""
    return (
        (F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1))
        .cast("bigint")
        .alias(WEIGHT_COLUMN)
    )


def count_rows(df: DataFrame, where: Column | None = None) -> Column:
    """Build a row count aggregate for a weighted or unweighted table, with an optional filter."""
    weight = copies(df) if where is None else F.when(where, copies(df))
    return F.coalesce(F.sum(weight), F.lit(0))


def expand_weighted_rows(df: DataFrame, output_col: str) -> DataFrame:
    """Explode each row into ``_copies`` rows, indexed from 0 in ``output_col``.

    Exploding in two stages keeps array sizes bounded regardless of the weight.
    """
    last_index = F.col(WEIGHT_COLUMN) - 1
    chunk_start = F.col(output_col)
    chunks = df.withColumn(
        output_col,
        F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_ARRAY))),
    )
    indices = F.sequence(
        chunk_start, F.least(last_index, chunk_start + _COPIES_PER_ARRAY - 1)
    )
    return chunks.withColumn(output_col, F.explode(indices)).drop(WEIGHT_COLUMN)


def require_unweighted(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise if it is weighted. Use where individual rows are needed."""
    if WEIGHT_COLUMN in df.columns:
        raise ValueError(
            f"this needs ordinary rows, not rows that are counted by {WEIGHT_COLUMN}"
        )
    return df
