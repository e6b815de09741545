"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from lakemarts.queries import (
    analysis,
    checks,
    dashboards,
    live,
    loading,
    marts,
    transforms,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL = resources.files(__package__) / "sql"
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (loading, marts, live, dashboards, checks, transforms, analysis)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return reference DuckDB SQL over the input tables for each query with an exact result.

    The statements are written for clarity rather than scale, and the tests validate the Spark jobs
    against them. Shared subqueries are stored in ``sql/shared`` and prepended as common table
    expressions (CTEs).
    """
    shared_ctes = _read_statements(_SQL / "shared")

    def resolve_dependencies(statement: str) -> list[str]:
        referenced_ctes = [
            name for name in _TABLE_NAME.findall(statement) if name in shared_ctes
        ]
        return [
            cte
            for name in referenced_ctes
            for cte in (*resolve_dependencies(shared_ctes[name]), name)
        ]

    def prepend_ctes(statement: str) -> str:
        ctes = [
            f"{name} AS (\n{shared_ctes[name]})"
            for name in dict.fromkeys(resolve_dependencies(statement))
        ]
        return (
            f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"
            if ctes
            else statement
        )

    return {
        name: prepend_ctes(statement)
        for name, statement in _read_statements(_SQL).items()
    }


def _read_statements(sql_dir: Traversable) -> dict[str, str]:
    files = sorted(
        (file for file in sql_dir.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
