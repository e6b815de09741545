"""Column expressions. All use built-in Spark functions, so they benefit from code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def exact_column(name: str) -> Column:
    """Return the top-level column ``name``, quoted so it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
