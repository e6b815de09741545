-- What the scheduled run builds in an empty warehouse.
WITH due AS (
    SELECT table_name FROM load_history
    WHERE status = 'Loaded'
      AND load_time BETWEEN TIMESTAMP '2026-07-01 00:00' AND TIMESTAMP '2026-07-01 06:00'
),
sizes(table_name, needs, size) AS (
    SELECT 'fct_trips', ['raw_trips'], count(*) FROM trips
    UNION ALL SELECT 'dim_pickup_zones', ['raw_trips'], count(*) FROM taxi_zones
    UNION ALL SELECT 'agg_daily_revenue_by_zone', ['raw_trips'], count(*) FROM zone_days
    UNION ALL SELECT 'fct_weather_hourly', ['raw_weather'], count(*) FROM readings
    UNION ALL SELECT 'dim_weather_stations', ['raw_weather'], count(DISTINCT [station_name])
              FROM readings
    UNION ALL SELECT 'agg_daily_weather', ['raw_weather'], count(*) FROM weather_days
    UNION ALL SELECT 'mart_trip_demand_weather', ['raw_trips', 'raw_weather'], count(*)
              FROM zone_day_weather
    UNION ALL SELECT 'mart_hourly_demand_vs_temperature', ['raw_trips', 'raw_weather'], count(*)
              FROM hour_readings
    UNION ALL SELECT 'mart_trip_weather_detail', ['raw_trips', 'raw_weather'], count(*)
              FROM trip_readings
)
SELECT table_name,
       if(list_has_all((SELECT list(table_name) FROM due), needs), 'built', 'skipped') AS status,
       if(list_has_all((SELECT list(table_name) FROM due), needs), size, NULL) AS row_count
FROM sizes
