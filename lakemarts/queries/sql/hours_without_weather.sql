-- The hours without a reading that have trips or lie between readings, with their trips.
SELECT trip_hour, coalesce(trip_count, 0) AS trip_count
FROM (
    SELECT unnest(range(min(observation_hour), max(observation_hour), INTERVAL 1 HOUR)) AS trip_hour
    FROM readings
)
FULL JOIN trip_hours USING (trip_hour)
WHERE trip_hour NOT IN (SELECT observation_hour FROM readings)
