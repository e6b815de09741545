-- The numeric measures of the city's daily weather.
SELECT * EXCLUDE (station_id, dominant_sky_condition, weather_category) FROM weather_days
