-- Mean trips over all pairs of an hour's readings on wet days, by whether the second shows rain.
SELECT hour(trip_hour)::INTEGER AS hour_of_day,
       avg(trip_count) FILTER (other.precipitation_in > 0) AS raining,
       avg(trip_count) FILTER (coalesce(other.precipitation_in, 0) <= 0) AS not_raining
FROM hour_readings
JOIN readings AS other USING (observation_hour)
JOIN weather_days ON trip_hour::DATE = weather_date AND total_precip_in > 0
GROUP BY ALL
