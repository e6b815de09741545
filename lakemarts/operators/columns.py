"""Select, rename, clean and profile DataFrame columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemarts.functions import ColumnOrName, as_column, exact_column
from lakemarts.operators.ordering import with_row_number


def columns_except(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names in order, omitting those in ``exclude`` (case-insensitive)."""
    excluded = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in excluded]


def select_star(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, adding the prefix and suffix to each name."""
    columns = columns_except(df, exclude)
    return df.select(
        *(exact_column(name).alias(f"{prefix}{name}{suffix}") for name in columns)
    )


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is not trimmed."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.nullif(exact_column(name), F.lit("")) for name in string_cols}
    )


def column_values(
    df: DataFrame,
    column: ColumnOrName,
    *,
    where: Column | str | None = None,
    order_by: Column | None = None,
    descending: bool = True,
    max_records: int | None = None,
) -> DataFrame:
    """Return each distinct ``value``, including null, with its ``row_count`` and ``position``.

    Values are ranked by the ``order_by`` aggregate (row count by default), then by value.
    ``max_records`` limits the result to the top-ranked values.
    """
    filtered = df if where is None else df.filter(where)
    value_counts = filtered.groupBy(as_column(column).alias("value")).agg(
        F.count("*").alias("row_count"),
        (F.count("*") if order_by is None else order_by).alias("__measure"),
    )
    direction = F.desc_nulls_first if descending else F.asc_nulls_last
    sort_keys = [direction("__measure"), F.asc_nulls_last("value")]
    if max_records is not None:
        value_counts = value_counts.orderBy(*sort_keys).limit(max_records)
    return with_row_number(value_counts, sort_keys, "position").drop("__measure")
