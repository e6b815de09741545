"""Storage layout for a deployment's tables, extracts and streaming checkpoints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemarts import schemas
from lakemarts.folders import Location
from lakemarts.session import run_concurrently, create_scratch_dir
from lakemarts.sources.tables import AppendOnlyTable, Partitioning, PublishedTable

# Merge targets are partitioned by time to limit how much a merge rewrites; after a change here,
# overwrite the table before merging again. The trip-level mart needs no partitioning: it is written
# file by file from the fact table, so Parquet statistics on its ``trip_date`` skip most files.
PARTITIONING = {
    "fct_trips": Partitioning(
        "trip_date", "pickup_datetime", cluster_by=(schemas.LOAD_TIME,)
    ),
    "restated_demand_weather": Partitioning("trip_day", "trip_date"),
    "trip_versions": Partitioning(
        "trip_month", "pickup_datetime", "month", ("valid_from",)
    ),
    "live_station_hours": Partitioning("observation_date", "observation_hour"),
    "live_daily_revenue_by_zone": Partitioning("trip_month", "trip_date", "month"),
}


class Warehouse:
    """A root directory containing ``loaded``, ``published``, ``extracts`` and ``checkpoints``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._root = Location(spark, str(root))
        self.published_folder = self._root / "published"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, kept until the application ends."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def loaded(self, name: str) -> AppendOnlyTable:
        """Return an append-only table, such as a raw table, also readable via ``InputTables``."""
        return AppendOnlyTable(
            self._root / "loaded" / f"{name}.parquet", schemas.APPEND_ONLY_SCHEMAS[name]
        )

    def published(self, name: str) -> PublishedTable:
        """Return a published fact table, dimension, aggregate or mart."""
        return PublishedTable(self.published_folder / name, PARTITIONING.get(name))

    def extract(self, panel: str) -> PublishedTable:
        """Return the extract table for a dashboard panel."""
        return PublishedTable(self._root / "extracts" / panel)

    def publish(self, **tables: DataFrame) -> None:
        """Overwrite the named published tables concurrently."""
        writes = [
            partial(self.published(name).replace, df) for name, df in tables.items()
        ]
        run_concurrently(*writes)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return (self._root / "checkpoints" / stream_name).uri

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table by name, validating published tables against their declared schema."""
        if name in schemas.APPEND_ONLY_SCHEMAS:
            return self.loaded(name).read()
        df = self.published(name).read()
        schemas.require_columns(
            df.schema, schemas.PUBLISHED_SCHEMAS.get(name, df.schema), name
        )
        return df
