-- Dates with rain in an hour that has trips.
SELECT DISTINCT trip_hour::DATE AS trip_date FROM hour_readings WHERE precipitation_in > 0
