-- Station-days with a single distinct temperature.
SELECT station_id, observation_hour::DATE AS weather_date
FROM all_readings
GROUP BY ALL
HAVING count(DISTINCT temperature_f) = 1
