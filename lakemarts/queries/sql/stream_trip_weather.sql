-- Every arrived trip with each reading of its pickup hour.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, total_amount,
       temperature_f, precipitation_in, weather_category
FROM trip_readings
