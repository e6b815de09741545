-- Station-hours with several readings.
SELECT station_id, observation_hour, count(*) AS n_records
FROM all_readings
GROUP BY ALL
HAVING n_records > 1
