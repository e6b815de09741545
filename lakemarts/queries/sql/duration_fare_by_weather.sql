-- Unweighted means of the zone-days' durations and fares.
SELECT weather_category, avg(avg_duration_minutes) AS avg_duration_minutes,
       avg(avg_fare) AS avg_fare
FROM zone_day_weather
GROUP BY ALL
