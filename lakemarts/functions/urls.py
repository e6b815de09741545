"""Extract URL components using string matching.

Unlike Spark's ``parse_url``, these functions accept URLs that are malformed or have no scheme.
Matching is case-sensitive, and values are not decoded or trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName, as_column

# Scheme prefixes to strip, in this order, before extracting the host or path.
HOST_SCHEMES = ("android-app://", "http://", "https://")
PATH_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text before the first ``/`` or ``?`` after stripping schemes."""
    return F.regexp_extract(_strip_schemes(url, HOST_SCHEMES), r"\A[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the first ``/`` and the next ``?``, including any ``#fragment``.

    Without a ``/``, a URL with a query string returns an empty string and a bare host is unchanged.
    """
    stripped_url = _strip_schemes(url, PATH_SCHEMES)
    path = F.regexp_extract(stripped_url, "/([^?]*)", 1)
    return F.when(stripped_url.rlike("[/?]"), path).otherwise(stripped_url)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the parameter value after the first ``name=``, or null if it is missing or empty.

    The match is not anchored, so ``id`` also matches ``uid=``.
    """
    remainder = F.split_part(url, F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.substring_index(remainder, "&", 1), F.lit(""))


def _strip_schemes(url: ColumnOrName, schemes: tuple[str, ...]) -> Column:
    url = as_column(url)
    for scheme in schemes:
        url = F.replace(url, F.lit(scheme))
    return url
