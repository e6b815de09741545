"""Dashboard panels at hourly granularity.

``hourly_mart`` is ``mart_hourly_demand_vs_temperature``, which has one row per reading. Two
panels are defined over all pairs of readings within an hour; they compute the same results from
hourly counts to avoid a self-join.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemarts.analytics.daily_panels import is_wet_day
from lakemarts.functions.clock import day_start, iso_weekday, timestamp_ntz_literal
from lakemarts.models.trips import CARD, CASH
from lakemarts.operators.counted import count_rows

DAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Hourly precipitation bucket labels, and inclusive upper bounds in inches for the middle three.
PRECIPITATION_LABELS = ["0 (dry)", '0–0.1"', '0.1–0.25"', '0.25–0.5"', '>0.5"']
PRECIPITATION_LIMITS = (0.1, 0.25, 0.5)


def hourly_demand_series(hourly_mart: DataFrame) -> DataFrame:
    """Return the temperature and hourly trip count for each reading, ordered by hour."""
    return hourly_mart.select("trip_hour", "trip_count", "temperature_f").orderBy(
        "trip_hour"
    )


def demand_by_hour(hourly_mart: DataFrame) -> DataFrame:
    """Return mean trips by hour of day. Hours without trips are excluded, not counted as zero."""
    return hourly_mart.groupBy(_hour_of_day()).agg(_mean_trips()).orderBy("hour_of_day")


def demand_heatmap(hourly_mart: DataFrame) -> DataFrame:
    """Return mean trips by hour of day and day of week."""
    weekday = iso_weekday("trip_hour").alias("day_of_week")
    heatmap = hourly_mart.groupBy(_hour_of_day(), weekday).agg(_mean_trips())
    label = F.element_at(F.lit(DAY_LABELS), F.col("day_of_week")).alias("day_label")
    return heatmap.select("hour_of_day", "day_of_week", label, "avg_trips")


def demand_by_precip_bucket(hourly_mart: DataFrame) -> DataFrame:
    """Return mean trips by precipitation bucket. Null precipitation falls in the last bucket."""
    precip_in = F.col("precipitation_in")
    bucket = F.when(precip_in == 0, 0)
    for index, upper_bound in enumerate(PRECIPITATION_LIMITS, start=1):
        bucket = bucket.when(precip_in <= upper_bound, index)
    sort_key = bucket.otherwise(len(PRECIPITATION_LABELS) - 1).alias("sort_key")
    label = F.get(F.lit(PRECIPITATION_LABELS), "sort_key").alias("precip_bucket")
    by_bucket = hourly_mart.groupBy(sort_key).agg(_mean_trips())
    return by_bucket.select(label, "sort_key", "avg_trips").orderBy("sort_key")


def rain_effect_by_hour(hourly_mart: DataFrame, daily_mart: DataFrame) -> DataFrame:
    """Compare mean trips with and without rain by hour of day, on days with precipitation.

    Each reading is weighted by its hour's reading count. Null precipitation is treated as dry.
    """
    wet_days = daily_mart.filter(is_wet_day()).select("trip_date").distinct()
    join_condition = day_start("trip_hour") == F.col("trip_date")
    hourly = _aggregate_by_hour(hourly_mart).join(wet_days, join_condition, "left_semi")

    def weighted_mean(matching_readings: Column) -> Column:
        weight = matching_readings * F.col("readings").cast("double")
        return F.try_divide(F.sum(weight * F.col("trip_count")), F.sum(weight))

    rain_effect = hourly.groupBy(_hour_of_day()).agg(
        weighted_mean(F.col("wet_readings")).alias("raining"),
        weighted_mean(F.col("readings") - F.col("wet_readings")).alias("not_raining"),
    )
    return rain_effect.orderBy("hour_of_day")


def rainy_days(hourly_mart: DataFrame) -> DataFrame:
    """Return the dates on which it rained during an hour with trips, in ascending order."""
    return (
        hourly_mart.filter(_is_raining())
        .select(_trip_date())
        .distinct()
        .orderBy("trip_date")
    )


def rainy_day_drilldown(hourly_mart: DataFrame, day: date | None = None) -> DataFrame:
    """Return hourly trips and max precipitation on :func:`rainy_days`, optionally for one ``day``.

    ``trip_count`` is the hour's trip count multiplied by the square of its reading count.
    """
    if day is not None:
        hour = F.col("trip_hour")
        day_filter = (hour >= timestamp_ntz_literal(day)) & (
            hour < timestamp_ntz_literal(day + timedelta(days=1))
        )
        hourly_mart = hourly_mart.filter(day_filter)
    hourly = _aggregate_by_hour(hourly_mart).select(
        _trip_date(),
        _hour_of_day(),
        (F.col("trip_count") * F.col("readings") * F.col("readings")).alias(
            "trip_count"
        ),
        "precipitation_in",
    )
    day_had_rain = F.bool_or(_is_raining()).over(Window.partitionBy("trip_date"))
    return (
        hourly.withColumn("day_had_rain", day_had_rain)
        .filter("day_had_rain")
        .drop("day_had_rain")
    )


def payment_mix_by_weather(trip_mart: DataFrame) -> DataFrame:
    """Return card and cash payments as a percentage of all trips, by pickup-hour weather category.

    A trip is counted once per reading in its hour. The trip-level mart may contain weighted rows.
    """

    def payment_pct(payment_type: int) -> Column:
        payment_count = count_rows(trip_mart, F.col("payment_type") == payment_type)
        return payment_count * 100.0 / count_rows(trip_mart)

    payment_mix = trip_mart.groupBy("weather_category").agg(
        payment_pct(CARD).alias("credit_card_pct"), payment_pct(CASH).alias("cash_pct")
    )
    return payment_mix.orderBy(F.desc("credit_card_pct"), "weather_category")


def _aggregate_by_hour(hourly_mart: DataFrame) -> DataFrame:
    return hourly_mart.groupBy("trip_hour", "trip_count").agg(
        F.count("*").alias("readings"),
        F.count_if(_is_raining()).alias("wet_readings"),
        F.max("precipitation_in").alias("precipitation_in"),
    )


def _is_raining() -> Column:
    return F.col("precipitation_in") > 0


def _trip_date() -> Column:
    return F.to_date("trip_hour").alias("trip_date")


def _hour_of_day() -> Column:
    return F.hour("trip_hour").alias("hour_of_day")


def _mean_trips() -> Column:
    return F.avg("trip_count").alias("avg_trips")
