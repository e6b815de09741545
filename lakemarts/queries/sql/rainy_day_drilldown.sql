-- Trips summed over all pairs of an hour's readings, on the days with rain during trips.
SELECT trip_hour::DATE AS trip_date, hour(trip_hour)::INTEGER AS hour_of_day,
       sum(trip_count)::BIGINT AS trip_count, max(other.precipitation_in) AS precipitation_in
FROM hour_readings
JOIN readings AS other USING (observation_hour)
WHERE trip_hour::DATE IN (SELECT trip_hour::DATE FROM hour_readings WHERE precipitation_in > 0)
GROUP BY ALL
