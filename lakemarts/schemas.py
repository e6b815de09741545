"""Explicit schemas for the inputs and for the published tables shared between domains.

Inputs are read with these schemas and published tables are validated against them, so schema
drift raises an error instead of silently changing results.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()

LOAD_TIME = "_load_timestamp"
RAW_PICKUP = "tpep_pickup_datetime"
RAW_DROPOFF = "tpep_dropoff_datetime"
RAW_TRIP_KEY = ("vendorid", RAW_PICKUP, RAW_DROPOFF)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match that of its target table."""


def require_columns(actual: StructType, expected: StructType, table: str) -> None:
    """Raise an error unless both schemas have the same column names and types, in any order."""
    found, required = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if found != required:
        raise SchemaMismatchError(
            f"columns of {table} differ: "
            f"missing {sorted(required - found)}, unexpected {sorted(found - required)}"
        )


def _schema(*parts: StructType, **columns: DataType) -> StructType:
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def _override_fields(schema: StructType, **overrides: DataType | None) -> StructType:
    """Return a copy of ``schema`` with columns added or retyped; ``None`` drops a column."""
    columns = {field.name: field.dataType for field in schema} | overrides
    return _schema(
        **{name: dtype for name, dtype in columns.items() if dtype is not None}
    )


# Trip record fields. Pickup and dropoff times are epoch microseconds in local wall-clock time.
TRIP_FIELDS = _schema(
    vendorid=BIGINT,
    tpep_pickup_datetime=BIGINT,
    tpep_dropoff_datetime=BIGINT,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    ratecodeid=BIGINT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)

# Schema variants of incoming trip files: all strings, typed with times as microseconds or as
# timestamps, and the legacy schema with floating-point counts.
TEXT_TRIP_FIELDS = _schema(**dict.fromkeys(TRIP_FIELDS.names, STRING))
TIMESTAMP_TRIP_FIELDS = _override_fields(
    TRIP_FIELDS, tpep_pickup_datetime=TIME, tpep_dropoff_datetime=TIME
)
LEGACY_TRIP_FIELDS = _override_fields(
    TIMESTAMP_TRIP_FIELDS,
    passenger_count=DOUBLE,
    ratecodeid=DOUBLE,
    payment_type=INT,
    cbd_congestion_fee=None,
    dispatch_note=STRING,
)

# Weather reading fields, in metric units. They remain strings until staging.
WEATHER_FIELDS = _schema(
    station=STRING,
    station_name=STRING,
    date=STRING,
    temperature=STRING,
    wind_speed=STRING,
    wind_gust=STRING,
    precipitation=STRING,
    relative_humidity=STRING,
    snow_depth=STRING,
    sky_condition=STRING,
    pres_wx_mw1=STRING,
)

_FILE_ROW = _schema(file_name=STRING, row_no=BIGINT)
_FILE_LINE = _schema(file_name=STRING, line_no=BIGINT)
_FILE_MODIFIED = _schema(file_last_modified=TIME)

RAW_TRIPS = _schema(TRIP_FIELDS, _load_timestamp=TIME)
RAW_WEATHER = _schema(WEATHER_FIELDS, _load_timestamp=TIME)
TAXI_ZONES = _schema(
    locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING
)
LOAD_HISTORY = _schema(
    table_name=STRING,
    file_name=STRING,
    file_last_modified=TIME,
    load_time=TIME,
    status=STRING,
    row_count=BIGINT,
    error_count=BIGINT,
)

# Tables that an input directory may contain.
INPUT_SCHEMAS = {
    "raw_trips": RAW_TRIPS,
    "raw_weather": RAW_WEATHER,
    "landed_trips": _schema(_FILE_ROW, _FILE_MODIFIED, TEXT_TRIP_FIELDS),
    "landed_weather": _schema(_FILE_LINE, _FILE_MODIFIED, line=STRING),
    "legacy_trips": LEGACY_TRIP_FIELDS,
    "load_history": LOAD_HISTORY,
    "taxi_zones": TAXI_ZONES,
    "zone_centroids": _schema(locationid=BIGINT, latitude=DOUBLE, longitude=DOUBLE),
    "pages": _schema(page_id=BIGINT, url=STRING, html=STRING),
}

LIVE_TRIP_WEATHER = _schema(
    **dict.fromkeys(RAW_TRIP_KEY, BIGINT),
    pulocationid=BIGINT,
    total_amount=DOUBLE,
    temperature_f=DOUBLE,
    precipitation_in=DOUBLE,
    weather_category=STRING,
)

# Append-only streaming sinks. Ingested rows include their source file and position for lineage.
APPEND_ONLY_SCHEMAS = {
    "raw_trips": _schema(_FILE_ROW, RAW_TRIPS),
    "raw_weather": _schema(_FILE_LINE, RAW_WEATHER),
    "rejected_trips": _schema(
        _FILE_ROW,
        TEXT_TRIP_FIELDS,
        bad_field=STRING,
        bad_value=STRING,
        _load_timestamp=TIME,
    ),
    "rejected_weather": _schema(
        _FILE_LINE, line=STRING, reason=STRING, _load_timestamp=TIME
    ),
    "load_history": LOAD_HISTORY,
    "live_trip_weather": LIVE_TRIP_WEATHER,
}

FCT_TRIPS = _schema(
    trip_id=STRING,
    vendor_id=BIGINT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    trip_duration_minutes=BIGINT,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    rate_code_id=BIGINT,
    store_and_fwd_flag=STRING,
    pickup_location_id=BIGINT,
    dropoff_location_id=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    total_amount=DOUBLE,
    _load_timestamp=TIME,
)
DIM_PICKUP_ZONES = _schema(
    zone_id=BIGINT, borough=STRING, zone=STRING, service_zone=STRING
)
AGG_DAILY_REVENUE_BY_ZONE = _schema(
    trip_date=TIME,
    zone_id=BIGINT,
    zone_name=STRING,
    borough=STRING,
    service_zone=STRING,
    trip_count=BIGINT,
    total_revenue=DOUBLE,
    avg_fare=DOUBLE,
    avg_tip=DOUBLE,
    avg_distance_miles=DOUBLE,
    avg_duration_minutes=DOUBLE,
)
FCT_WEATHER_HOURLY = _schema(
    station_id=STRING,
    station_name=STRING,
    observation_hour=TIME,
    temperature_f=DOUBLE,
    relative_humidity_pct=DOUBLE,
    wind_speed_mph=DOUBLE,
    precipitation_in=DOUBLE,
    sky_conditions=STRING,
    weather_type=STRING,
)
DIM_WEATHER_STATIONS = _schema(
    station_id=STRING,
    station_name=STRING,
    common_name=STRING,
    iata_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    city=STRING,
)
_DAILY_WEATHER_MEASURES = _schema(
    avg_temp_f=DOUBLE,
    min_temp_f=DOUBLE,
    max_temp_f=DOUBLE,
    total_precip_in=DOUBLE,
    avg_humidity_pct=DOUBLE,
    avg_wind_mph=DOUBLE,
    dominant_sky_condition=STRING,
)
AGG_DAILY_WEATHER = _schema(
    _schema(weather_date=TIME, station_id=STRING), _DAILY_WEATHER_MEASURES
)
MART_TRIP_DEMAND_WEATHER = _schema(
    AGG_DAILY_REVENUE_BY_ZONE, _DAILY_WEATHER_MEASURES, weather_category=STRING
)
MART_HOURLY_DEMAND_VS_TEMPERATURE = _schema(
    trip_hour=TIME,
    trip_count=BIGINT,
    avg_fare=DOUBLE,
    avg_distance_miles=DOUBLE,
    temperature_f=DOUBLE,
    precipitation_in=DOUBLE,
    relative_humidity_pct=DOUBLE,
    wind_speed_mph=DOUBLE,
    sky_conditions=STRING,
)
MART_TRIP_WEATHER_DETAIL = _schema(
    trip_id=STRING,
    pickup_datetime=TIME,
    trip_date=DATE,
    pickup_hour=INT,
    day_of_week=INT,
    pickup_location_id=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    tip_rate=DOUBLE,
    trip_distance=DOUBLE,
    trip_duration_minutes=BIGINT,
    total_amount=DOUBLE,
    temperature_f=DOUBLE,
    precipitation_in=DOUBLE,
    wind_speed_mph=DOUBLE,
    relative_humidity_pct=DOUBLE,
    weather_category=STRING,
)

LIVE_STATION_HOURS = _schema(
    station_id=STRING,
    observation_hour=TIME,
    observation_timestamp=TIME,
    temperature_f=DOUBLE,
    precipitation_in=DOUBLE,
    wind_speed_mph=DOUBLE,
    _load_timestamp=TIME,
)

# Tables published by the builds.
PUBLISHED_SCHEMAS = {
    "fct_trips": FCT_TRIPS,
    "dim_pickup_zones": DIM_PICKUP_ZONES,
    "agg_daily_revenue_by_zone": AGG_DAILY_REVENUE_BY_ZONE,
    "fct_weather_hourly": FCT_WEATHER_HOURLY,
    "dim_weather_stations": DIM_WEATHER_STATIONS,
    "agg_daily_weather": AGG_DAILY_WEATHER,
    "mart_trip_demand_weather": MART_TRIP_DEMAND_WEATHER,
    "mart_hourly_demand_vs_temperature": MART_HOURLY_DEMAND_VS_TEMPERATURE,
    "mart_trip_weather_detail": MART_TRIP_WEATHER_DETAIL,
}
