"""Year-over-year comparisons of archived trips."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakemarts.functions.clock import to_epoch_micros
from lakemarts.models.pickups import pickup_date
from lakemarts.models.trips import valid_trips
from lakemarts.operators.unions import matching_names
from lakemarts.schemas import RAW_DROPOFF, RAW_PICKUP, TRIP_FIELDS
from lakemarts.sources.inputs import InputTables


def year_over_year_demand(
    archive: InputTables, pattern: str = "%trips%", exclude_pattern: str = ""
) -> DataFrame:
    """Compare each zone's monthly trips and revenue with the prior year's, where available.

    Reads all tables currently in the archive whose names match. Each may store times as timestamps
    or epoch microseconds. Duplicates are counted, and null zone ids form their own group.
    """
    empty_trips = archive.spark.range(0).select().to(TRIP_FIELDS)
    table_names = matching_names(archive, pattern, exclude_pattern)
    trip_dfs = [_monthly_trips(archive[name], name) for name in table_names]
    trips = reduce(DataFrame.union, trip_dfs, _monthly_trips(empty_trips, ""))
    monthly = trips.groupBy("trip_month", "zone_id").agg(
        F.array_join(F.sort_array(F.collect_set("source")), ",").alias("source_tables"),
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
    )
    month_index = F.year("trip_month") * 12 + F.month("trip_month")
    prior_year_window = (
        Window.partitionBy("zone_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    with_prior_year = monthly.select(
        "*",
        F.max("trip_count").over(prior_year_window).alias("prior_trips"),
        F.max("total_revenue").over(prior_year_window).alias("prior_revenue"),
    )
    prior = F.col("prior_trips")
    return with_prior_year.withColumn(
        "change_pct", (F.col("trip_count") - prior) / prior * 100
    )


def _monthly_trips(df: DataFrame, table_name: str) -> DataFrame:
    def to_micros(time_col: str) -> Column:
        if isinstance(df.select(time_col).schema[0].dataType, IntegralType):
            return F.col(time_col)
        return to_epoch_micros(F.col(time_col).cast("timestamp_ntz"))

    micros_cols = {
        time_col: to_micros(time_col) for time_col in (RAW_PICKUP, RAW_DROPOFF)
    }
    trips = valid_trips(df.withColumns(micros_cols))
    return trips.select(
        F.trunc(pickup_date(trips), "month").alias("trip_month"),
        F.col("pulocationid").cast("bigint").alias("zone_id"),
        F.lit(table_name.lower()).alias("source"),
        F.col("total_amount").cast("double"),
    )
