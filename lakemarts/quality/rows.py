"""Row-level data quality checks.

Each check is defined by a predicate that is true for invalid rows, so a report can evaluate many
checks in a single table scan.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.operators.counted import count_rows


def is_missing(column: str) -> Column:
    """Return the violation predicate for :func:`not_null`."""
    return F.isnull(column)


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return rows.filter(is_missing(column))


def is_false(expression: str, column: str | None = None) -> Column:
    """Return the violation predicate for :func:`expression_is_true`."""
    return ~F.expr(f"{column} {expression}" if column else expression)


def expression_is_true(
    rows: DataFrame, expression: str, column: str | None = None
) -> DataFrame:
    """Return rows where a SQL expression is false. With ``column``, pass a suffix like ``>= 0``."""
    return rows.filter(is_false(expression, column))


def is_out_of_range(
    column: str, min_value: Any = None, max_value: Any = None, inclusive: bool = True
) -> Column:
    """Return the violation predicate for :func:`accepted_range`."""
    value, out_of_range = F.col(column), F.lit(False)
    if min_value is not None:
        lower_bound = _bound_to_column(min_value)
        out_of_range |= value < lower_bound if inclusive else value <= lower_bound
    if max_value is not None:
        upper_bound = _bound_to_column(max_value)
        out_of_range |= value > upper_bound if inclusive else value >= upper_bound
    return out_of_range


def accepted_range(
    rows: DataFrame,
    column: str,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows outside the bounds. Each bound is optional; strings are parsed as SQL."""
    return rows.filter(is_out_of_range(column, min_value, max_value, inclusive))


def is_blank(column: str, trim_whitespace: bool = True) -> Column:
    """Return the violation predicate for :func:`not_empty_string`."""
    return (F.trim(column) if trim_whitespace else F.col(column)) == ""


def not_empty_string(
    rows: DataFrame, column: str, trim_whitespace: bool = True
) -> DataFrame:
    """Return rows where ``column`` is an empty string, optionally after trimming spaces."""
    return rows.filter(is_blank(column, trim_whitespace))


def is_unlisted(column: str, values: Sequence[Any]) -> Column:
    """Return the violation predicate for :func:`accepted_values`."""
    return ~is_listed(column, values) & F.isnotnull(column)


def accepted_values(rows: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Return each non-null value not in ``values``, with its row count in ``n_records``."""
    invalid_df = rows.filter(is_unlisted(column, values))
    return invalid_df.groupBy(column).agg(count_rows(rows).alias("n_records"))


def is_listed(column: str, values: Sequence[Any]) -> Column:
    """Return the violation predicate for :func:`not_accepted_values`."""
    return F.col(column).isin(list(values))


def not_accepted_values(
    rows: DataFrame, column: str, values: Sequence[Any]
) -> DataFrame:
    """Return the distinct forbidden values found in ``column``."""
    return rows.filter(is_listed(column, values)).select(column).distinct()


def _bound_to_column(value: Any) -> Column:
    return F.expr(value) if isinstance(value, str) else F.lit(value)
