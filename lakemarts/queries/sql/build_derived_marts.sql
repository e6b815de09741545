-- Daily demand and revenue by pickup zone, with the day's weather.
SELECT * FROM zone_day_weather
