"""Publish a validated trip fact table and quarantine all remaining raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.models import trips
from lakemarts.operators.joins import broadcast_if_small
from lakemarts.plans.suites import TRIP_CHECKS
from lakemarts.quality.report import Check, quality_report
from lakemarts.schemas import LOAD_TIME, RAW_DROPOFF, RAW_PICKUP
from lakemarts.session import materialized
from lakemarts.settings import overridden
from lakemarts.sources.warehouse import Warehouse

QUARANTINE = "quarantined_trips"
FACT_CHECKS = tuple(check for check in TRIP_CHECKS if check.table == "fct_trips")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def publish_checked_trips(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    taxi_zones: DataFrame,
    checks: Sequence[Check] = FACT_CHECKS,
) -> DataFrame:
    """Overwrite ``fct_trips`` with each trip's latest valid record and return the quality report.

    All other rows are quarantined with all their columns, and ``outcome`` set to the rejection
    reason or ``superseded``. An invalid record therefore never replaces a valid one. Neither table
    is written unless every check on the new rows ends in ``pass`` or ``warn``.
    """
    flagged_df = _with_rejection_reason(raw_trips, taxi_zones)
    ranked_df = trips.latest_deliveries(
        flagged_df, among="outcome IS NULL", flag="is_chosen"
    )
    # Ranking sorts every raw row at full width, valid or not, so use smaller shuffle partitions.
    num_partitions = 2 * int(warehouse.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    with overridden(warehouse.spark, {_SHUFFLE_PARTITIONS_KEY: num_partitions}):
        # Tie-breaking is nondeterministic, so materialize the ranking before deriving both tables.
        materialized_df = materialized(ranked_df, split_by="is_chosen")
    facts = trips.fct_trips(materialized_df.filter("is_chosen"))
    tables = {
        "fct_trips": facts,
        "dim_pickup_zones": trips.dim_pickup_zones(taxi_zones),
    }
    report = quality_report(warehouse.spark, tables, checks)
    if report.filter(~F.col("status").isin("pass", "warn")).isEmpty():
        quarantined_df = materialized_df.filter("NOT is_chosen").drop("is_chosen")
        warehouse.published(QUARANTINE).replace(
            quarantined_df.fillna({"outcome": "superseded"})
        )
        warehouse.publish(fct_trips=facts)
    return report


def outcomes_by_load_day(warehouse: Warehouse) -> DataFrame:
    """Aggregate row counts and revenue by load date and outcome, counting each raw row once."""
    published_df = warehouse["fct_trips"].withColumn("outcome", F.lit("published"))
    columns = (F.to_date(LOAD_TIME).alias("load_date"), "outcome", "total_amount")
    union_df = published_df.select(*columns).union(
        warehouse[QUARANTINE].select(*columns)
    )
    return union_df.groupBy("load_date", "outcome").agg(
        F.count("*").alias("row_count"), F.sum("total_amount").alias("total_revenue")
    )


def _with_rejection_reason(raw_trips: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Add the first failed rule as ``outcome``. A null payment type, fare or zone is allowed."""
    zones = broadcast_if_small(taxi_zones.select("locationid").distinct())
    has_valid_times = F.coalesce(F.col(RAW_DROPOFF) > F.col(RAW_PICKUP), F.lit(False))
    rejection_reason = (
        F.when(~has_valid_times, "bad_times")
        .when(F.isnull("total_amount"), "null_total")
        .when(~F.col("payment_type").isin(*trips.PAYMENT_TYPES), "bad_payment_type")
        .when(F.col("fare_amount") < 0, "negative_fare")
        .when(F.isnotnull("pulocationid") & F.isnull("locationid"), "unknown_zone")
    )
    joined_df = raw_trips.join(
        zones, F.col("pulocationid") == F.col("locationid"), "left"
    )
    return joined_df.withColumn("outcome", rejection_reason).drop("locationid")
