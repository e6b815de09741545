-- Each trip with every reading of its pickup hour, or once without one.
SELECT *, coalesce(label, 'mild') AS weather_category
FROM trips
LEFT JOIN labelled_readings ON trip_hour = observation_hour
