"""Data quality check suites for each domain's tables."""

from lakemarts.functions.weather import WEATHER_CATEGORIES
from lakemarts.models.trips import CASH, PAYMENT_TYPES
from lakemarts.models.weather import PLAUSIBLE_TEMP_RANGE_F, STATION_HOUR_KEY
from lakemarts.quality.report import Check

_KNOWN_ZONE = {"to": "dim_pickup_zones", "field": "zone_id"}
_PLAUSIBLE_TEMPERATURE = dict(zip(("min_value", "max_value"), PLAUSIBLE_TEMP_RANGE_F))


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [Check(table, "not_null", column) for column in columns]


def _check_with_tolerance(
    name: str, rule: str, column: str, where: str = "true", **options: object
) -> Check:
    """Build a ``fct_trips`` check that tolerates a few violations before warning or failing."""
    return Check(
        "fct_trips",
        rule,
        column,
        options,
        where,
        warn_above=10,
        error_above=100,
        name=name,
    )


TRIP_CHECKS = (
    *_not_null_checks("stg_trips", "trip_id", "pickup_datetime", "total_amount"),
    Check("stg_trips", "unique", "trip_id"),
    *_not_null_checks("fct_trips", "trip_id"),
    Check("fct_trips", "unique", "trip_id"),
    Check("fct_trips", "accepted_values", "payment_type", {"values": PAYMENT_TYPES}),
    Check("fct_trips", "expression_is_true", "fare_amount", {"expression": ">= 0"}),
    Check("fct_trips", "relationships", "pickup_location_id", _KNOWN_ZONE),
    *_not_null_checks("dim_pickup_zones", "zone_id", "borough"),
    Check("dim_pickup_zones", "unique", "zone_id"),
    *_not_null_checks(
        "agg_daily_revenue_by_zone", "trip_date", "zone_id", "trip_count"
    ),
)

WEATHER_CHECKS = (
    *_not_null_checks("stg_weather", *STATION_HOUR_KEY),
    *_not_null_checks("fct_weather_hourly", *STATION_HOUR_KEY, "temperature_f"),
    Check(
        "fct_weather_hourly", "accepted_range", "temperature_f", _PLAUSIBLE_TEMPERATURE
    ),
    Check(
        "fct_weather_hourly",
        "unique_combination",
        options={"columns": STATION_HOUR_KEY},
    ),
    *_not_null_checks("dim_weather_stations", "station_id"),
    Check("dim_weather_stations", "unique", "station_id"),
    *_not_null_checks("agg_daily_weather", "weather_date", "station_id", "avg_temp_f"),
)

DERIVED_CHECKS = (
    *_not_null_checks(
        "mart_trip_demand_weather", "trip_date", "zone_id", "trip_count", "avg_temp_f"
    ),
    Check("mart_trip_demand_weather", "missing_dates", "trip_date"),
    *_not_null_checks(
        "mart_hourly_demand_vs_temperature", "trip_hour", "trip_count", "temperature_f"
    ),
    Check("mart_hourly_demand_vs_temperature", "unique", "trip_hour"),
    *_not_null_checks(
        "mart_trip_weather_detail", "trip_id", "trip_date", "weather_category"
    ),
    Check("mart_trip_weather_detail", "unique", "trip_id"),
    Check(
        "mart_trip_weather_detail",
        "accepted_values",
        "weather_category",
        {"values": WEATHER_CATEGORIES},
    ),
)

TRIP_PLAUSIBILITY_CHECKS = (
    _check_with_tolerance(
        "passengers_present", "not_null", "passenger_count", where="payment_type != 0"
    ),
    _check_with_tolerance(
        "distance_in_range",
        "accepted_range",
        "trip_distance",
        min_value=0,
        max_value=100,
        inclusive=False,
    ),
    _check_with_tolerance(
        "cash_has_no_tip",
        "expression_is_true",
        "tip_amount",
        where=f"payment_type = {CASH}",
        expression="= 0",
    ),
    _check_with_tolerance(
        "total_covers_fare",
        "expression_is_true",
        "total_amount",
        where="fare_amount >= 0",
        expression=">= fare_amount",
    ),
)

# The trip suite's row-level checks using raw column names, to trace failures to source records.
RAW_TRIP_ROW_CHECKS = (
    Check("valid_trips", "not_null", "total_amount"),
    Check("valid_trips", "accepted_values", "payment_type", {"values": PAYMENT_TYPES}),
    Check("valid_trips", "expression_is_true", "fare_amount", {"expression": ">= 0"}),
    Check("valid_trips", "relationships", "pulocationid", _KNOWN_ZONE),
)

SUITES = {
    "trips": TRIP_CHECKS,
    "weather": WEATHER_CHECKS,
    "derived": DERIVED_CHECKS,
    "plausibility": TRIP_PLAUSIBILITY_CHECKS,
}
