"""Forecasting models that train on data before a cutoff date and predict from that date onward."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.analytics.regression import CategoricalFeature, fit_linear
from lakemarts.functions.arithmetic import clamp
from lakemarts.functions.clock import to_epoch_micros, timestamp_ntz_literal
from lakemarts.models.pickups import (
    aggregate_by_hour,
    pickup_date,
    pickup_hour_of_day,
    pickup_micros,
    pickup_hour_join_condition,
)
from lakemarts.models.trips import ROUTE_KEY
from lakemarts.models.weather import PLAUSIBLE_TEMP_RANGE_F
from lakemarts.operators.joins import broadcast_if_small
from lakemarts.session import materialized

# Metered distances outside this range are treated as missing.
VALID_DISTANCE_RANGE_MILES = (0.01, 100.0)
# Training trips are bucketed by log distance; ten bands span a factor of e.
DISTANCE_BANDS = 10
DEGREES_PER_BAND = 20
# Trip count at which a zone's estimated effect is shrunk by half.
ZONE_SHRINKAGE_TRIPS = 50
# Imputed for hours with no valid temperature.
DEFAULT_TEMPERATURE_F = 55.0


def forecast_hourly_demand(
    trips: DataFrame, hourly_weather: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``predicted_trips`` and the actual count for each hour from ``cutoff`` onward.

    Only hours with both trips and readings are included. The model is log-linear, so the effects
    of time of day (fitted separately for weekends), weekday and weather are multiplicative.
    """
    demand = aggregate_by_hour(trips, F.count("*").alias("trip_count"))
    hourly = materialized(
        demand.join(_aggregate_hourly_weather(hourly_weather), "trip_hour")
    )
    hour = F.col("trip_hour")
    is_train = hour < timestamp_ntz_literal(cutoff)
    time_of_day = CategoricalFeature(
        F.hour(hour) + F.when(_is_weekend(hour), 24).otherwise(0), 48
    )
    log_prediction = fit_linear(
        hourly.filter(is_train),
        F.log1p("trip_count"),
        _weather_features(),
        [time_of_day, CategoricalFeature(F.weekday(hour), 7)],
    )
    prediction = _safe_expm1(log_prediction).alias("predicted_trips")
    return hourly.filter(~is_train).select(hour, "trip_count", prediction)


def predict_trip_durations(
    trips: DataFrame, hourly_weather: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per trip picked up from ``cutoff`` onward, with ``predicted_minutes`` added.

    Log duration is regressed on distance, time of day and weather, then adjusted by pickup and
    dropoff zone effects. Missing or invalid distances are imputed from the route's mean log
    distance, falling back to the city-wide mean. All trips before the cutoff are used for training.
    """
    is_train = pickup_micros(trips) < to_epoch_micros(timestamp_ntz_literal(cutoff))
    features = build_trip_features(trips, hourly_weather, is_train)
    log_miles = F.col("log_miles")
    log_prediction = fit_linear(
        aggregate_duration_samples(features.filter(is_train)),
        F.log1p("minutes"),
        [
            log_miles,
            log_miles**2,
            log_miles**3,
            F.col("is_weekend"),
            *_weather_features(),
        ],
        [CategoricalFeature(F.col("pickup_hour"), 24)],
        weight=F.col("trips"),
    )
    effects = _zone_effects(features.filter(is_train), log_prediction)
    holdout = features.filter(~is_train)
    for endpoint, zone_col in enumerate(ROUTE_KEY):
        endpoint_effects = (
            effects.filter(F.col("end") == endpoint)
            .drop("end")
            .toDF(zone_col, f"{zone_col}_effect")
        )
        holdout = holdout.join(broadcast_if_small(endpoint_effects), zone_col, "left")
        log_prediction += F.coalesce(f"{zone_col}_effect", F.lit(0.0))
    return holdout.select(
        *trips.columns, _safe_expm1(log_prediction).alias("predicted_minutes")
    )


def build_trip_features(
    trips: DataFrame, hourly_weather: DataFrame, is_train: Column
) -> DataFrame:
    """Add the duration model's features to every trip, imputing distances from training trips."""
    log_distance = F.when(
        F.col("trip_distance").between(*VALID_DISTANCE_RANGE_MILES),
        F.log("trip_distance"),
    )
    by_route = trips.filter(is_train).groupBy(*ROUTE_KEY)
    route_stats = materialized(
        by_route.agg(
            F.avg(log_distance).alias("usual"), F.count(log_distance).alias("n")
        )
    )
    (global_mean,) = route_stats.agg(
        F.try_divide(F.sum(F.col("usual") * F.col("n")), F.sum("n"))
    ).first()
    weather = broadcast_if_small(
        materialized(_aggregate_hourly_weather(hourly_weather))
    )
    feature_cols = {
        "log_miles": F.coalesce(log_distance, "usual", F.lit(global_mean or 0.0)),
        "pickup_hour": pickup_hour_of_day(trips),
        "is_weekend": _is_weekend(pickup_date(trips)),
    }
    return (
        trips.join(broadcast_if_small(route_stats.drop("n")), list(ROUTE_KEY), "left")
        .join(weather, pickup_hour_join_condition(trips, "trip_hour"), "left")
        .withColumns(feature_cols)
    )


def aggregate_duration_samples(features: DataFrame) -> DataFrame:
    """Return the count (``trips``) and median duration (``minutes``) for each feature bucket.

    Bucketing keeps the training set from growing with trip volume, and medians resist outliers
    from meters left running. Durations are whole minutes, so a median only needs a count per value.
    """
    return features.groupBy(
        "pickup_hour",
        "is_weekend",
        F.floor(F.col("log_miles") * DISTANCE_BANDS).alias("distance_band"),
        F.floor(F.col("degrees") / DEGREES_PER_BAND).alias("temperature_band"),
        (F.col("inches") > 0).alias("is_wet"),
    ).agg(
        F.count("*").alias("trips"),
        F.median("trip_duration_minutes").alias("minutes"),
        *(F.avg(name).alias(name) for name in ("log_miles", "degrees", "inches")),
    )


def _zone_effects(features: DataFrame, log_prediction: Column) -> DataFrame:
    """Return the median residual by route ``end`` and ``zone``, shrunk toward 0 for rare zones."""
    residual = F.round(F.log1p("trip_duration_minutes") - log_prediction, 2).alias(
        "error"
    )
    residuals = features.select(
        F.posexplode(F.array(*ROUTE_KEY)).alias("end", "zone"), residual
    )
    shrinkage_factor = F.count("*") / (F.count("*") + ZONE_SHRINKAGE_TRIPS)
    effect = (F.median("error") * shrinkage_factor).alias("effect")
    return materialized(residuals.groupBy("end", "zone").agg(effect))


def _aggregate_hourly_weather(hourly_weather: DataFrame) -> DataFrame:
    temperature = F.col("temperature_f")
    return hourly_weather.groupBy(F.col("observation_hour").alias("trip_hour")).agg(
        F.avg(F.when(temperature.between(*PLAUSIBLE_TEMP_RANGE_F), temperature)).alias(
            "degrees"
        ),
        F.max("precipitation_in").alias("inches"),
    )


def _weather_features() -> list[Column]:
    precip_in = clamp(F.coalesce("inches", F.lit(0.0)), 0.0, 1.0)
    return [
        precip_in > 0,
        F.sqrt(precip_in),
        F.coalesce("degrees", F.lit(DEFAULT_TEMPERATURE_F)),
    ]


def _is_weekend(time: Column) -> Column:
    return F.weekday(time) >= 5


def _safe_expm1(log1p_value: Column) -> Column:
    """Invert ``log1p``, clamping the input so the result is finite and non-negative."""
    return F.expm1(clamp(log1p_value, 0.0, 50.0))
