-- The failures of the weather domain's checks.
WITH names AS (SELECT DISTINCT station_id, station_name FROM readings),
results(table_name, check_name, column_name, failures) AS (
    SELECT 'stg_weather', 'not_null', unnest(['station_id', 'observation_hour']),
           count(*) - unnest([count(station_id), count(observation_hour)]) FROM readings
    UNION ALL SELECT 'fct_weather_hourly', 'not_null',
                     unnest(['station_id', 'observation_hour', 'temperature_f']),
                     count(*)
                     - unnest([count(station_id), count(observation_hour), count(temperature_f)])
              FROM readings
    UNION ALL SELECT 'fct_weather_hourly', 'accepted_range', 'temperature_f', count(*)
              FROM readings WHERE temperature_f NOT BETWEEN -30 AND 120
    UNION ALL SELECT 'fct_weather_hourly', 'unique_combination', 'station_id,observation_hour',
                     count(*)
              FROM (SELECT observation_hour FROM readings GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_weather_stations', 'not_null', 'station_id', count(*)
              FROM names WHERE station_id IS NULL
    UNION ALL SELECT 'dim_weather_stations', 'unique', 'station_id', count(*)
              FROM (SELECT station_id FROM names GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'agg_daily_weather', 'not_null',
                     unnest(['weather_date', 'station_id', 'avg_temp_f']),
                     count(*) - unnest([count(weather_date), count(station_id), count(avg_temp_f)])
              FROM weather_days
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
