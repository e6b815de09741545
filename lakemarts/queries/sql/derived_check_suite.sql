-- The failures of the checks on the cross-domain marts.
WITH results(table_name, check_name, column_name, failures) AS (
    SELECT 'mart_trip_demand_weather', 'not_null',
           unnest(['trip_date', 'zone_id', 'trip_count', 'avg_temp_f']),
           count(*)
           - unnest([count(trip_date), count(zone_id), count(trip_count), count(avg_temp_f)])
    FROM zone_day_weather
    UNION ALL SELECT 'mart_trip_demand_weather', 'missing_dates', 'trip_date',
                     coalesce(date_diff('day', min(trip_date), max(trip_date)) + 1, 0) - count(*)
              FROM city_days
    UNION ALL SELECT 'mart_hourly_demand_vs_temperature', 'not_null',
                     unnest(['trip_hour', 'trip_count', 'temperature_f']),
                     count(*) - unnest([count(trip_hour), count(trip_count), count(temperature_f)])
              FROM hour_readings
    UNION ALL SELECT 'mart_hourly_demand_vs_temperature', 'unique', 'trip_hour', count(*)
              FROM (SELECT trip_hour FROM hour_readings GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'mart_trip_weather_detail', 'not_null',
                     unnest(['trip_id', 'trip_date', 'weather_category']),
                     count(*) - unnest([count(trip_id), count(pickup), count(weather_category)])
              FROM trip_readings
    UNION ALL SELECT 'mart_trip_weather_detail', 'unique', 'trip_id', count(*)
              FROM (SELECT trip_id FROM trip_readings GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'mart_trip_weather_detail', 'accepted_values', 'weather_category',
                     count(DISTINCT weather_category)
              FROM trip_readings
              WHERE weather_category NOT IN ('rainy', 'freezing', 'cold', 'hot', 'mild')
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
