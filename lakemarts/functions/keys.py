"""Surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName, as_column

# Use the dbt_utils null placeholder so that keys match those generated in SQL warehouses.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(
    columns: Sequence[ColumnOrName], null_text: str = NULL_MARKER
) -> Column:
    """Return the lowercase hex MD5 hash of the columns, cast to strings and joined with ``-``.

    Nulls are replaced with ``null_text``. Pass ``""`` to treat nulls as empty strings, or another
    system's null placeholder to reproduce its keys.
    """
    if isinstance(columns, str) or not columns:
        raise ValueError("a surrogate key needs a list of at least one column")
    parts = [
        F.coalesce(as_column(column).cast("string"), F.lit(null_text))
        for column in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
