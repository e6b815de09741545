-- Hourly demand next to each reading of the hour.
SELECT trip_hour, trip_count, avg_fare, avg_distance_miles, temperature_f, precipitation_in,
       relative_humidity_pct, wind_speed_mph, sky_conditions
FROM hour_readings
