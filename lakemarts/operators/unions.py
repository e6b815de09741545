"""Union tables with different schemas."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakemarts.functions import exact_column
from lakemarts.operators.series import constant_rows


def union_relations(
    tables: Mapping[str, DataFrame],
    *,
    column_override: Mapping[str, str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union all rows of the given tables, matching columns by name, case-insensitively.

    Missing columns are filled with nulls. Each column takes its type from the first table that has
    it, unless ``column_override`` specifies one. ``include`` or ``exclude`` restricts the columns,
    ``where`` filters every table, and ``source_column_name`` records each row's source table.
    """
    if include and exclude:
        raise ValueError(
            "give either the columns to include or those to exclude, not both"
        )
    all_fields: dict[str, StructField] = {}
    for df in tables.values():
        for field in df.schema:
            all_fields.setdefault(field.name.lower(), field)
    selected = {name.lower() for name in include or all_fields} - {
        name.lower() for name in exclude
    }
    fields = [field for name, field in all_fields.items() if name in selected]
    if not fields:
        raise ValueError(f"there are no columns to stack in the tables {list(tables)}")
    overrides = {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }

    def align_schema(source: str) -> DataFrame:
        df = tables[source] if where is None else tables[source].filter(where)
        source_cols = {name.lower(): exact_column(name) for name in df.columns}
        columns = (
            [F.lit(source).alias(source_column_name)] if source_column_name else []
        )
        for field in fields:
            name = field.name.lower()
            data_type = overrides.get(name, field.dataType)
            columns.append(
                source_cols.get(name, F.lit(None)).cast(data_type).alias(field.name)
            )
        return df.select(*columns)

    return reduce(DataFrame.union, map(align_schema, tables))


def union_by_pattern(
    tables: Mapping[str, DataFrame],
    pattern: str,
    exclude_pattern: str = "",
    **options: Any,
) -> DataFrame:
    """Union the tables whose names match ``pattern`` but not ``exclude_pattern``.

    Patterns use case-insensitive SQL ``LIKE`` syntax, e.g. ``prefix%``. Only the matching tables
    are looked up. They are passed to :func:`union_relations` in alphabetical order, along with
    ``options``.
    """
    names = matching_names(tables, pattern, exclude_pattern)
    return union_relations({name: tables[name] for name in names}, **options)


def matching_names(
    names: Iterable[str], pattern: str, exclude_pattern: str = ""
) -> list[str]:
    """Return the names that :func:`union_by_pattern` would select, in alphabetical order."""
    selected = (name for name in names if _is_selected(name, pattern, exclude_pattern))
    return sorted(selected, key=str.lower)


def union_catalog_tables(
    spark: SparkSession,
    schema_pattern: str,
    pattern: str,
    exclude_pattern: str = "",
    **options: Any,
) -> DataFrame:
    """Union matching catalog tables and views in the schemas that match ``schema_pattern``.

    Patterns work as in :func:`union_by_pattern`. Each row's source is recorded as ``schema.table``.
    """
    catalog = spark.catalog
    tables = {
        f"{schema.name}.{table.name}": spark.table(f"`{schema.name}`.`{table.name}`")
        for schema in catalog.listDatabases()
        if _is_like(schema.name, schema_pattern)
        for table in sorted(catalog.listTables(schema.name))
        if not table.isTemporary and _is_selected(table.name, pattern, exclude_pattern)
    }
    return union_relations(tables, **options)


def row_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame], name_col: str
) -> DataFrame:
    """Return each table's name (in ``name_col``) and ``row_count``, using a single aggregation."""
    # Add an uncounted placeholder row per table so that empty tables report 0.
    placeholders = constant_rows(spark, name=tables).select(
        F.col("name").cast("string"), F.lit(False)
    )
    tagged_dfs = [df.select(F.lit(name), F.lit(True)) for name, df in tables.items()]
    union_df = reduce(DataFrame.union, tagged_dfs, placeholders).toDF(
        name_col, "is_row"
    )
    return union_df.groupBy(name_col).agg(F.count_if("is_row").alias("row_count"))


def _is_selected(name: str, pattern: str, exclude_pattern: str) -> bool:
    return _is_like(name, pattern) and not _is_like(name, exclude_pattern)


def _is_like(name: str, pattern: str) -> bool:
    regex = re.escape(pattern).replace("%", ".*").replace("_", ".")
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
