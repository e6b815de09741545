-- The city's daily weather.
SELECT * EXCLUDE (weather_category) FROM weather_days
