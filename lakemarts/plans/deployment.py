"""A single entry point for looking up a deployment's tables by name."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from lakemarts.models import trips, weather
from lakemarts.sources.inputs import InputTables, file_stream
from lakemarts.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Deployment:
    """Access to a warehouse's raw tables, staging views and published tables.

    Externally loaded tables can be passed as ``inputs`` and take precedence.
    """

    warehouse: Warehouse
    inputs: InputTables | None = None
    station: weather.Station = weather.CITY_STATION

    def __getitem__(self, name: str) -> DataFrame:
        if self._is_external(name):
            return self.inputs[name]
        match name:
            case "stg_trips":
                return trips.stg_trips(self["raw_trips"])
            case "stg_weather":
                return weather.stg_weather(self["raw_weather"], self.station)
            case "taxi_zones":
                return self.warehouse["dim_pickup_zones"].withColumnRenamed(
                    "zone_id", "locationid"
                )
        return self.warehouse[name]

    def loaded_since(self, raw_table: str, since: datetime) -> DataFrame:
        """Read the raw rows loaded at or after ``since``, pruning earlier load dates."""
        if self._is_external(raw_table):
            return self.inputs.read(raw_table, since)
        return self.warehouse.loaded(raw_table).read(since)

    def stream(self, raw_table: str) -> DataFrame:
        """Read a raw table as a streaming DataFrame."""
        if self._is_external(raw_table):
            return self.inputs.stream(raw_table)
        spark = self.warehouse.spark
        table = self.warehouse.loaded(raw_table)
        return file_stream(
            spark, table.location.uri, "parquet", table.schema, any_depth=True
        )

    def _is_external(self, name: str) -> bool:
        return self.inputs is not None and name in self.inputs
