-- Each reading's temperature with its hour's trips.
SELECT trip_hour, trip_count, temperature_f FROM hour_readings
