-- The mart rows that the loads from June on touch, with their figures before those loads.
WITH old_weather AS (
    SELECT observation_hour::DATE AS old_day, avg(temperature_f) AS old_avg_temp_f,
           CASE WHEN sum(precipitation_in) > 0.1 THEN 'rainy'
                WHEN max(temperature_f) < 32 THEN 'freezing'
                WHEN max(temperature_f) < 50 THEN 'cold'
                WHEN max(temperature_f) >= 85 THEN 'hot' ELSE 'mild' END AS old_weather_category
    FROM readings
    WHERE _load_timestamp < '2026-06-01'
    GROUP BY 1
),
old_rows AS (
    SELECT old_day, old_avg_temp_f, old_weather_category, pulocationid AS old_zone,
           count(*) AS old_trip_count, sum(total_amount) AS old_total_revenue
    FROM trips
    JOIN old_weather ON pickup::DATE = old_day
    WHERE _load_timestamp < '2026-06-01'
    GROUP BY ALL
)
SELECT trip_date, zone_id, trip_count, total_revenue, avg_temp_f, weather_category,
       old_trip_count, old_total_revenue, old_avg_temp_f, old_weather_category
FROM zone_day_weather
LEFT JOIN old_rows ON trip_date = old_day AND zone_id IS NOT DISTINCT FROM old_zone
WHERE EXISTS (SELECT 1 FROM readings
              WHERE _load_timestamp >= '2026-06-01' AND observation_hour::DATE = trip_date)
   OR EXISTS (SELECT 1 FROM trips
              WHERE _load_timestamp >= '2026-06-01' AND pickup::DATE = trip_date
                AND pulocationid IS NOT DISTINCT FROM zone_id)
