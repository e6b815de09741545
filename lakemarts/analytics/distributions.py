"""Trip distributions by duration, fare, tip, route and time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemarts.functions.arithmetic import is_finite, width_bucket
from lakemarts.functions.geo import haversine_distance
from lakemarts.models.pickups import aggregate_by_hour, pickup_date, pickup_zone
from lakemarts.models.trips import CARD, ROUTE_KEY
from lakemarts.operators.counted import WEIGHT_COLUMN, copies
from lakemarts.operators.quantiles import weighted_quantiles
from lakemarts.operators.series import date_spine, generate_series, with_date_spine
from lakemarts.session import materialized

# A HyperLogLog sketch with 2**14 buckets has a standard error below 1 percent.
ROUTE_SKETCH_BITS = 14


def trips_lasting_at_least(trips: DataFrame, max_minutes: int) -> DataFrame:
    """Count trips lasting at least ``generated_number`` minutes, for values up to ``max_minutes``.

    Trips are pre-aggregated by duration, so the window only spans the generated series.
    """
    minutes = generate_series(trips.sparkSession, max_minutes)
    duration = F.least("trip_duration_minutes", F.lit(max_minutes)).alias(
        "generated_number"
    )
    counts = minutes.join(trips.groupBy(duration).count(), "generated_number", "left")
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("generated_number")))
    return counts.select(
        "generated_number", F.coalesce(cumulative_count, F.lit(0)).alias("trip_count")
    )


def fare_histogram(
    trips: DataFrame, low: float, high: float, buckets: int
) -> DataFrame:
    """Count trips by payment type and equal-width ``fare_bucket``. Every trip is counted once."""
    bucket = width_bucket("fare_amount", low, high, buckets).alias("fare_bucket")
    return trips.groupBy("payment_type", bucket).agg(F.count("*").alias("trip_count"))


def zone_day_calendar(
    trips: DataFrame, zones: DataFrame, start: date, end: date
) -> DataFrame:
    """Count trips per known zone and day from ``start`` up to ``end``, filling gaps with 0."""
    calendar = with_date_spine(zones.select("zone_id"), "day", start, end)
    counts = trips.groupBy(pickup_date(trips).alias("date_day"), pickup_zone()).count()
    return calendar.join(counts, ["date_day", "zone_id"], "left").select(
        "date_day", "zone_id", F.coalesce("count", F.lit(0)).alias("trip_count")
    )


def hours_without_weather(trips: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Return ``trip_count`` for hours with no reading that have trips or fall between readings.

    The hourly mart excludes these trips, and the trip-level mart labels their weather ``mild``.
    """
    observed_hours = hourly_weather.select(
        F.col("observation_hour").alias("trip_hour")
    ).distinct()
    observed_hours = materialized(observed_hours)
    hourly_counts = aggregate_by_hour(trips, F.count("*").alias("trip_count"))
    first_hour, last_hour = observed_hours.agg(
        F.min("trip_hour"), F.max("trip_hour")
    ).first()
    if first_hour is not None:
        spine = date_spine(trips.sparkSession, "hour", first_hour, last_hour).toDF(
            "trip_hour"
        )
        hourly_counts = hourly_counts.join(spine, "trip_hour", "full").fillna(
            0, "trip_count"
        )
    return hourly_counts.join(observed_hours, "trip_hour", "left_anti")


def route_distances(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each route's trip count, mean metered miles and distance between zone centroids."""
    routes = trips.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance_miles"),
    )
    joined, coord_cols = routes, []
    for zone_col in ROUTE_KEY:
        lat_lon_cols = [f"{zone_col}_latitude", f"{zone_col}_longitude"]
        zone_coords = centroids.select("locationid", "latitude", "longitude").toDF(
            zone_col, *lat_lon_cols
        )
        joined = joined.join(zone_coords, zone_col, "left")
        coord_cols += lat_lon_cols
    return joined.select(
        *routes.columns,
        haversine_distance(*coord_cols, unit="mi").alias("straight_miles"),
        haversine_distance(*coord_cols, unit="km").alias("straight_km"),
    )


def approx_daily_routes(trips: DataFrame) -> DataFrame:
    """Return the trip count and approximate distinct route count for each day.

    Tasks shuffle one small sketch per day, whereas an exact count would shuffle every route.
    """
    has_route = F.isnotnull(ROUTE_KEY[0]) & F.isnotnull(ROUTE_KEY[1])
    sketch = F.hll_sketch_agg(
        F.when(has_route, F.xxhash64(*ROUTE_KEY)), ROUTE_SKETCH_BITS
    )
    return trips.groupBy(pickup_date(trips)).agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_estimate(sketch).alias("approx_routes"),
    )


def tip_rate_quantiles(
    trip_mart: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate tip rate quantiles by pickup-hour weather category.

    ``trip_mart`` is ``mart_trip_weather_detail`` or its weighted form, and ``pair_count`` is the
    number of rows represented. Only card trips are included, as meters do not record cash tips.
    """
    card_trips = trip_mart.filter(
        (F.col("payment_type") == CARD) & is_finite("tip_rate")
    )
    rates = card_trips.select("weather_category", "tip_rate", copies(card_trips))
    probs = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    quantiles = weighted_quantiles(
        rates, ["weather_category"], "tip_rate", WEIGHT_COLUMN, probs
    )
    return quantiles.withColumnRenamed("total_weight", "pair_count")
