-- Mean trips per hour of the day and day of the week.
SELECT hour(trip_hour)::INTEGER AS hour_of_day, isodow(trip_hour)::INTEGER AS day_of_week,
       strftime(trip_hour, '%a') AS day_label, avg(trip_count) AS avg_trips
FROM hour_readings
GROUP BY ALL
