-- The zone-days that have readings, with that day's weather.
SELECT * EXCLUDE (weather_date, station_id)
FROM zone_days
JOIN weather_days ON trip_date = weather_date
