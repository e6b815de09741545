-- Every trip with calendar fields, its tip rate and its hour's weather.
SELECT trip_id, pickup AS pickup_datetime, pickup::DATE AS trip_date,
       hour(pickup)::INTEGER AS pickup_hour, isodow(pickup)::INTEGER AS day_of_week,
       pulocationid AS pickup_location_id, payment_type, fare_amount, tip_amount,
       if(fare_amount > 0, tip_amount / fare_amount, NULL) AS tip_rate, trip_distance,
       duration AS trip_duration_minutes, total_amount, temperature_f, precipitation_in,
       wind_speed_mph, relative_humidity_pct, weather_category
FROM trip_readings
