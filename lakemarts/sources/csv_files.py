"""Read CSV files with a header row, such as the manually maintained zone lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting and disable trimming so that strings round-trip unchanged.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup table. Only empty fields become null; strings such as ``N/A`` are preserved.

    Lookup tables are small and must be correct, so the read fails on a malformed row or a header
    that does not match the schema's column names and order.
    """
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(path, mode="FAILFAST", enforceSchema=False)
