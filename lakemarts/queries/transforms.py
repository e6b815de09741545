"""Queries that apply the generic table transforms to the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.functions.arithmetic import safe_add, safe_divide, safe_subtract
from lakemarts.functions.urls import url_host, url_parameter, url_path
from lakemarts.models.pickups import pickup_date, pickup_zone
from lakemarts.models.trips import CARD, PAYMENT_TYPES, latest_deliveries
from lakemarts.operators.columns import column_values, nullcheck_table, select_star
from lakemarts.operators.reshape import pivot, unpivot
from lakemarts.operators.unions import union_by_pattern, union_relations
from lakemarts.plans.views import MartViews
from lakemarts.schemas import LOAD_TIME, RAW_TRIP_KEY
from lakemarts.sources.inputs import InputTables

SURCHARGES = (
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
CHARGES = ("fare_amount", "tip_amount", "tolls_amount", *SURCHARGES)


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per trip, dropping duplicates, refunds and superseded versions."""
    return latest_deliveries(InputTables(spark, data_dir)["raw_trips"])


def pivot_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot trip counts by zone and day into one column per payment type."""
    trips = MartViews.over(spark, data_dir).valid_trips
    group_keys = [pickup_date(trips), pickup_zone()]
    return pivot(trips, group_keys, "payment_type", PAYMENT_TYPES, prefix="payment_")


def unpivot_trip_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the nine charge columns into one row per trip and charge."""
    charges = MartViews.over(spark, data_dir).valid_trips.select(
        *RAW_TRIP_KEY, *CHARGES
    )
    return unpivot(charges, cast_to="double", exclude=RAW_TRIP_KEY)


def union_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy trips, aligning their different columns and types."""
    inputs = InputTables(spark, data_dir)
    return union_relations(
        {name: inputs[name] for name in ("raw_trips", "legacy_trips")},
        include=[
            "vendorid",
            "passenger_count",
            "pulocationid",
            "payment_type",
            "total_amount",
            "cbd_congestion_fee",
            "dispatch_note",
        ],
        column_override={"passenger_count": "double"},
    )


def union_tables_by_pattern(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "%R%",
    exclude_pattern: str = "L%",
) -> DataFrame:
    """Union the source tables whose names match a pattern and count their rows per load day."""
    source_tables = InputTables(
        spark, data_dir, prefixes=("raw_", "landed_", "legacy_", "taxi_")
    )
    unioned_df = union_by_pattern(source_tables, pattern, exclude_pattern)
    return unioned_df.groupBy(
        "source_relation", F.to_date(LOAD_TIME).alias("load_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count("vendorid").alias("with_vendor"),
        F.count("station").alias("with_station"),
    )


def select_trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and prefix all raw trip columns except tip amount, payment type and load time."""
    raw_trips = InputTables(spark, data_dir)["raw_trips"]
    return select_star(
        raw_trips, exclude=["tip_amount", "payment_type", LOAD_TIME], prefix="src_"
    )


def empty_text_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in the landed trip records."""
    return nullcheck_table(InputTables(spark, data_dir)["landed_trips"])


def dropoff_zone_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff zones of trips paid by card, ranked by frequency."""
    trips = MartViews.over(spark, data_dir).valid_trips
    return column_values(trips, "dolocationid", where=F.col("payment_type") == CARD)


def trip_safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip surcharges, net amount and fare per mile, handling nulls and zero distances."""
    return MartViews.over(spark, data_dir).valid_trips.select(
        *RAW_TRIP_KEY,
        safe_add(*SURCHARGES).alias("surcharges"),
        safe_subtract("total_amount", "tip_amount", "tolls_amount").alias("net_amount"),
        safe_divide("fare_amount", "trip_distance").alias("fare_per_mile"),
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and ``utm_source`` parameter from each page URL."""
    return InputTables(spark, data_dir)["pages"].select(
        "page_id",
        url_host("url").alias("url_host"),
        url_path("url").alias("url_path"),
        url_parameter("url", "utm_source").alias("utm_source"),
    )
