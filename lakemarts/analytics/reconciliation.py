"""Reconcile the published tables against each other from a downstream consumer's perspective.

Each table is read as plain Parquet, independently of the code that publishes it.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COUNT_COLUMNS = (
    "fact_trips",
    "zone_trips",
    "daily_mart_trips",
    "hourly_mart_trips",
    "detail_trips",
)
_REVENUE_COLUMNS = ("fact_revenue", "detail_revenue")


def reconcile_days(
    spark: SparkSession, published_dir: str, day: date | None = None
) -> DataFrame:
    """Return daily trips and revenue per table in ``published_dir``, optionally for one ``day``.

    ``fact_trips`` and ``zone_trips`` should match. The daily mart omits days without readings. The
    hourly and detail marts count a trip once per reading in its hour, but the detail mart always
    counts it at least once.
    """

    def read_metrics(table: str, time_col: str, **metrics: Column) -> DataFrame:
        df = spark.read.parquet(f"{published_dir}/{table}")
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        metrics_df = df.select(
            F.col(time_col).cast("date").alias("trip_date"), *metric_cols
        )
        return (
            metrics_df if day is None else metrics_df.filter(F.col("trip_date") == day)
        )

    one = F.lit(1)
    trip_count = F.col("trip_count")
    revenue = F.col("total_amount")
    table_metrics = [
        read_metrics("fct_trips", "trip_date", fact_trips=one, fact_revenue=revenue),
        read_metrics("agg_daily_revenue_by_zone", "trip_date", zone_trips=trip_count),
        read_metrics(
            "mart_trip_demand_weather", "trip_date", daily_mart_trips=trip_count
        ),
        read_metrics(
            "mart_hourly_demand_vs_temperature",
            "trip_hour",
            hourly_mart_trips=trip_count,
        ),
        read_metrics(
            "mart_trip_weather_detail",
            "trip_date",
            detail_trips=one,
            detail_revenue=revenue,
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_metrics
    )
    return combined.groupBy("trip_date").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS),
        *(F.sum(name).alias(name) for name in _REVENUE_COLUMNS),
    )
