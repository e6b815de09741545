"""Dashboard panels at daily granularity.

Parameters are named after the published table they expect: ``zone_days`` is
``agg_daily_revenue_by_zone``, ``daily_weather`` is ``agg_daily_weather`` and ``daily_mart`` is
``mart_trip_demand_weather``. Some metrics are averages of averages or double-count values;
this is noted on each affected function.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.functions.weather import feels_like

# Maps each output column to the service zone it reports on. Airports are excluded.
SERVICE_ZONE_COLUMNS = {
    "ewr": "EWR",
    "yellow_zone": "Yellow Zone",
    "boro_zone": "Boro Zone",
}


def daily_trip_summary(zone_days: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and fare by day. The fare is an unweighted mean of zone means."""
    daily = zone_days.groupBy("trip_date").agg(
        _sum_column("trip_count"), _sum_column("total_revenue"), _avg_column("avg_fare")
    )
    return daily.orderBy("trip_date")


def trip_kpis(zone_days: DataFrame) -> DataFrame:
    """Return one row with total trips, total revenue and the unweighted mean of daily fares."""
    return daily_trip_summary(zone_days).agg(
        _total_trips("trip_count"),
        _sum_column("total_revenue"),
        _avg_column("avg_fare"),
    )


def top_pickup_zones(zone_days: DataFrame, count: int = 10) -> DataFrame:
    """Return the top zones by trip count. Ids that share a name and borough count as one zone."""
    zone_totals = zone_days.groupBy("zone_name", "borough").agg(
        _sum_column("trip_count"), _sum_column("total_revenue")
    )
    sort_order = [
        F.desc("trip_count"),
        F.asc_nulls_last("zone_name"),
        F.asc_nulls_last("borough"),
    ]
    return zone_totals.orderBy(*sort_order).limit(count)


def daily_weather_series(daily_weather: DataFrame) -> DataFrame:
    """Return daily temperature range, precipitation, humidity and wind, ordered by date."""
    return daily_weather.drop("station_id", "dominant_sky_condition").orderBy(
        "weather_date"
    )


def weather_kpis(daily_weather: DataFrame) -> DataFrame:
    """Return one row with mean daily temperature, actual total precipitation and mean wind."""
    return daily_weather.agg(
        _avg_column("avg_temp_f"),
        _sum_column("total_precip_in"),
        _avg_column("avg_wind_mph"),
    )


def daily_demand_weather(daily_mart: DataFrame) -> DataFrame:
    """Return city-wide trips and revenue with the weather for each day.

    ``total_precip_in`` is overstated because the day's precipitation is summed once per zone with
    trips. Use :func:`daily_weather_series` for the actual amount.
    """
    daily = daily_mart.groupBy("trip_date").agg(
        _total_trips("trip_count"),
        _sum_column("total_revenue"),
        _daily_weather_value("avg_temp_f"),
        _sum_column("total_precip_in"),
        _daily_weather_value("weather_category"),
    )
    return daily.orderBy("trip_date")


def combined_kpis(daily_mart: DataFrame) -> DataFrame:
    """Aggregate :func:`daily_demand_weather` to one row, including its overstated precipitation."""
    return daily_demand_weather(daily_mart).agg(
        _total_trips("total_trips"),
        _sum_column("total_revenue"),
        _avg_column("avg_temp_f"),
        _sum_column("total_precip_in"),
    )


def trips_by_weather_category(daily_mart: DataFrame) -> DataFrame:
    """Return total trips per daily weather category, in descending order."""
    by_category = daily_mart.groupBy("weather_category").agg(_total_trips("trip_count"))
    return by_category.orderBy(F.desc("total_trips"), "weather_category")


def trips_by_temperature_band(daily_mart: DataFrame, width: int = 5) -> DataFrame:
    """Sum trips by daily mean temperature band. Null temperatures form a null band, sorted last."""
    band = (F.floor(F.col("avg_temp_f") / width) * width).alias("band_low")
    by_band = daily_mart.groupBy(band).agg(_total_trips("trip_count"))
    low = F.col("band_low")
    label = F.concat(low, F.lit("–"), low + width, F.lit("°F")).alias("temp_range")
    return by_band.select(low, label, "total_trips").orderBy(low.asc_nulls_last())


def rainy_vs_dry_days(daily_mart: DataFrame) -> DataFrame:
    """Compare mean daily trips on days with and without precipitation."""
    condition = F.when(is_wet_day(), "Rainy").otherwise("Dry").alias("condition")
    return (
        daily_demand_weather(daily_mart)
        .groupBy(condition)
        .agg(
            F.avg("total_trips").alias("avg_daily_trips"),
            F.count("*").alias("day_count"),
        )
    )


def wind_chill_demand(daily_mart: DataFrame) -> DataFrame:
    """Return daily trip totals with the feels-like temperature."""
    daily = daily_mart.groupBy("trip_date").agg(
        _daily_weather_value("avg_wind_mph"),
        _daily_weather_value("avg_temp_f"),
        _total_trips("trip_count"),
    )
    return daily.withColumn("feels_like_f", feels_like("avg_temp_f", "avg_wind_mph"))


def borough_weather_sensitivity(daily_mart: DataFrame) -> DataFrame:
    """Return mean trips per zone on dry and rainy days, and the percent change, by borough."""
    by_borough = daily_mart.groupBy("borough").agg(
        _mean_trips_where(~is_wet_day()).alias("dry"),
        _mean_trips_where(is_wet_day()).alias("rainy"),
    )
    pct_change = F.try_divide(F.col("rainy") - F.col("dry"), "dry") * 100
    return by_borough.withColumn("delta_pct", pct_change).orderBy(
        F.asc_nulls_last("delta_pct"), F.asc_nulls_last("borough")
    )


def service_zone_sensitivity(daily_mart: DataFrame) -> DataFrame:
    """Return mean trips per zone and day by weather category, pivoted on service zone."""
    service_zone = F.col("service_zone")
    agg_exprs = [
        _mean_trips_where(service_zone == label).alias(name)
        for name, label in SERVICE_ZONE_COLUMNS.items()
    ]
    filtered = daily_mart.filter(service_zone.isin(*SERVICE_ZONE_COLUMNS.values()))
    return filtered.groupBy("weather_category").agg(*agg_exprs)


def tip_rate_by_weather(daily_mart: DataFrame) -> DataFrame:
    """Return tip and tip rate by weather category, as unweighted means over zones and days."""
    tip_rate = F.when(F.col("avg_fare") > 0, F.col("avg_tip") / F.col("avg_fare"))
    by_category = daily_mart.groupBy("weather_category").agg(
        _avg_column("avg_tip"), F.avg(tip_rate).alias("avg_tip_rate")
    )
    return by_category.orderBy(F.desc("avg_tip_rate"), "weather_category")


def duration_fare_by_weather(daily_mart: DataFrame) -> DataFrame:
    """Return duration and fare by weather category, as unweighted means over zones and days."""
    by_category = daily_mart.groupBy("weather_category").agg(
        _avg_column("avg_duration_minutes"), _avg_column("avg_fare")
    )
    return by_category.orderBy(F.desc("avg_duration_minutes"), "weather_category")


def is_wet_day() -> Column:
    """Check for any precipitation, a lower threshold than the ``rainy`` category uses."""
    return F.col("total_precip_in") > 0


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _total_trips(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias("total_trips")


def _avg_column(name: str) -> Column:
    return F.avg(name).alias(name)


def _daily_weather_value(name: str) -> Column:
    """Aggregate a weather column whose value is constant within each day."""
    return F.max(name).alias(name)


def _mean_trips_where(condition: Column) -> Column:
    return F.coalesce(F.avg(F.when(condition, F.col("trip_count"))), F.lit(0.0))
