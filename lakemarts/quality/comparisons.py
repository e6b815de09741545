"""Data quality checks that compare two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from lakemarts.functions import exact_column
from lakemarts.operators.columns import columns_except
from lakemarts.operators.counted import WEIGHT_COLUMN, copies
from lakemarts.operators.joins import anti_join_null_safe

A_MINUS_B = "a_minus_b"
B_MINUS_A = "b_minus_a"


def relationships(rows: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` has no matching ``field`` in ``to``."""
    parent_keys = to.select(F.col(field).alias(column))
    return anti_join_null_safe(rows.filter(F.isnotnull(column)), parent_keys, [column])


def relationships_where(
    rows: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: Column | str = "true",
    to_condition: Column | str = "true",
) -> DataFrame:
    """Apply :func:`relationships` after filtering each table by its condition."""
    return relationships(
        rows.filter(from_condition), column, to.filter(to_condition), field
    )


def cardinality_equality(
    rows: DataFrame, column: str, to: DataFrame, field: str
) -> DataFrame:
    """Return values whose row counts differ, with ``num_rows`` for each table containing them."""
    union_df = _union_sides(
        rows.select(column, copies(rows)), to.select(field, copies(to))
    )
    counts = _count_sides(union_df, [column])
    mismatched_df = counts.filter(~F.equal_null("count_a", "count_b"))
    return mismatched_df.select(
        column,
        F.explode(F.array_compact(F.array("count_a", "count_b"))).alias("num_rows"),
    )


def equal_rowcount(
    rows: DataFrame, to: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``count_a``, ``count_b`` and their absolute difference, ``diff_count``, per group.

    The failure count is the sum of the differences. A group present in only one table is returned
    with a null count and difference, and does not fail. Keys containing a null never match.
    """
    abs_diff = F.abs(F.col("count_a") - F.col("count_b"))
    return _paired_counts(rows, to, group_by).withColumn("diff_count", abs_diff)


def fewer_rows_than(
    rows: DataFrame, to: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return both row counts per group, plus ``row_count_delta``, whose sum is the failure count.

    The delta is ``count_a - count_b`` if positive, 1 if the counts are equal, and otherwise 0.
    Groups are matched as in :func:`equal_rowcount`.
    """
    excess = F.col("count_a") - F.col("count_b")
    delta = F.when(excess >= 0, F.greatest(excess, F.lit(1))).otherwise(0)
    return _paired_counts(rows, to, group_by).withColumn("row_count_delta", delta)


def equality(
    rows: DataFrame,
    to: DataFrame,
    compare_columns: Sequence[str] = (),
    exclude_columns: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return the symmetric difference of two tables, with each row's source in ``which_diff``.

    The tables are compared as sets in a single shuffle: nulls are equal and duplicates are ignored.
    A nonzero ``precision`` first rounds fractional columns to that many decimals, half away from
    zero. Unless ``compare_columns`` is given, both tables must have the same columns.
    """
    if compare_columns and exclude_columns:
        raise ValueError(
            "give either the columns to compare or those to exclude, not both"
        )
    if not compare_columns:
        ignored_columns = [*exclude_columns, WEIGHT_COLUMN]
        compare_columns = columns_except(rows, ignored_columns)
        unmatched_columns = columns_except(rows, [*to.columns, *ignored_columns])
        unmatched_columns += columns_except(to, [*rows.columns, *ignored_columns])
        if unmatched_columns:
            raise ValueError(
                f"only one of the tables has the columns {unmatched_columns}"
            )

    def select_and_round(df: DataFrame) -> DataFrame:
        selected_df = df.select(*map(exact_column, compare_columns))
        if not precision:
            return selected_df
        rounded_columns = {
            field.name: F.round(exact_column(field.name), precision)
            for field in selected_df.schema
            if isinstance(field.dataType, FractionalType)
        }
        return selected_df.withColumns(rounded_columns)

    columns = [exact_column(name) for name in compare_columns]
    counts = _count_sides(
        _union_sides(select_and_round(rows), select_and_round(to)),
        columns,
        prefix="__count_",
    )
    side = F.when(F.isnull("__count_b"), A_MINUS_B).when(
        F.isnull("__count_a"), B_MINUS_A
    )
    return counts.select(side.alias("which_diff"), *columns).filter(
        F.isnotnull("which_diff")
    )


def equality_failures() -> Column:
    """Count :func:`equality` failures: differing rows plus the imbalance between the two sides."""
    only_a_count = F.count_if(F.col("which_diff") == A_MINUS_B)
    return 2 * F.greatest(only_a_count, F.count("*") - only_a_count)


def _paired_counts(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    union_df = _union_sides(
        df_a.select(*group_by, copies(df_a)), df_b.select(*group_by, copies(df_b))
    )
    if not group_by:
        return _count_sides(union_df, [])
    # Also group keys containing a null by their source table, so they never match across tables.
    has_null = F.array_contains(F.array(*map(F.isnull, group_by)), True)
    unmatched_side = F.when(has_null, F.col("__in_a")).alias("__unmatched_side")
    return _count_sides(union_df, [*group_by, unmatched_side]).drop("__unmatched_side")


def _union_sides(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    return df_a.withColumn("__in_a", F.lit(True)).union(
        df_b.withColumn("__in_a", F.lit(False))
    )


def _count_sides(
    union_df: DataFrame, keys: Sequence[Column | str], prefix: str = "count_"
) -> DataFrame:
    """Count rows per key in each source table. The count is null if the key is absent."""
    in_a = F.col("__in_a")
    return union_df.groupBy(*keys).agg(
        F.sum(F.when(in_a, copies(union_df))).alias(f"{prefix}a"),
        F.sum(F.when(~in_a, copies(union_df))).alias(f"{prefix}b"),
    )
