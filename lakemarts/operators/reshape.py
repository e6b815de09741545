"""Pivot and unpivot operators."""

import operator
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName, as_column, exact_column
from lakemarts.operators.columns import columns_except

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": F.like,
    "ilike": F.ilike,
}


def pivot(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    column: ColumnOrName,
    values: Sequence[Any],
    *,
    agg: str = "sum",
    cmp: str = "=",
    then_value: Any = 1,
    else_value: Any = 0,
    prefix: str = "",
    suffix: str = "",
    distinct: bool = False,
    slug: bool = False,
) -> DataFrame:
    """Pivot ``column`` into one aggregate column per listed value, in a single aggregation.

    Each output column applies the SQL aggregate ``agg`` to ``then_value`` where ``column`` matches
    the value under ``cmp``, and to ``else_value`` otherwise; both may be literals or columns. The
    defaults count rows and return 0 for a missing combination, where Spark's pivot returns null.
    ``slug`` normalizes the output column names to lowercase identifiers.
    """
    if cmp not in COMPARISONS:
        raise ValueError(f"cmp must be one of {list(COMPARISONS)}, got {cmp!r}")
    if not agg.isidentifier():
        raise ValueError(f"agg must name an aggregate function, got {agg!r}")
    names = [f"{prefix}{value}{suffix}" for value in values]
    if slug:
        names = [slugify(name) for name in names]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"the values must give distinct column names, got {names}")

    compare = COMPARISONS[cmp]
    pivot_col = as_column(column)
    case_cols = {
        f"__cell_{i}": F.when(compare(pivot_col, F.lit(value)), then_value).otherwise(
            else_value
        )
        for i, value in enumerate(values)
    }
    quantifier = "DISTINCT " if distinct else ""
    aggs = [
        F.expr(f"{agg}({quantifier}{col})").alias(name)
        for col, name in zip(case_cols, names)
    ]
    return df.withColumns(case_cols).groupBy(*group_by).agg(*aggs)


def unpivot(
    df: DataFrame,
    *,
    cast_to: str = "string",
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns into rows in a single scan, keeping null values.

    The ``exclude`` columns are kept as identifiers and the ``remove`` columns are dropped; both
    are matched case-insensitively. All other columns are cast to ``cast_to`` and unpivoted.
    """
    unpivot_names = columns_except(df, [*exclude, *remove])
    if not unpivot_names:
        raise ValueError("no columns are left to unpivot")
    id_cols = [exact_column(name) for name in exclude]
    value_cols = [
        exact_column(name).cast(cast_to).alias(name) for name in unpivot_names
    ]
    return df.unpivot(id_cols, value_cols, field_name, value_name)


def slugify(label: str) -> str:
    """Convert a label to a lowercase ASCII identifier: ``2nd Tea-Bar`` becomes ``_2nd_tea_bar``."""
    name = "_".join(
        re.sub(r"\W", "", word, flags=re.ASCII) for word in re.split("[ -]+", label)
    )
    return f"_{name}".lower() if name[:1].isdigit() else name.lower()
