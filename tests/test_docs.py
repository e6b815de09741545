"""Tests that the documentation covers every query and table."""

import inspect
from pathlib import Path

from lakemarts import schemas
from lakemarts.queries.catalog import all_queries
from lakemarts.streaming import live

DOCS_DIR = Path(__file__).parent.parent / "docs"


def test_every_query_is_documented_with_its_docstring():
    text = (DOCS_DIR / "queries.md").read_text(encoding="utf-8")
    documented_rows = {line for line in text.splitlines() if line.startswith("| `")}
    queries = all_queries().items()
    assert documented_rows == {
        f"| `{name}` | {inspect.getdoc(query)} |" for name, query in queries
    }


def test_every_table_is_documented():
    text = (DOCS_DIR / "tables.md").read_text(encoding="utf-8")
    tables = [*schemas.APPEND_ONLY_SCHEMAS, *schemas.PUBLISHED_SCHEMAS, *live.TABLES]
    assert [name for name in tables if f"| `{name}` |" not in text] == []
