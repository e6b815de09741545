-- Mean trips per hour of the day.
SELECT hour(trip_hour)::INTEGER AS hour_of_day, avg(trip_count) AS avg_trips
FROM hour_readings
GROUP BY ALL
