-- Trips per kind of daily weather.
SELECT weather_category, sum(total_trips)::BIGINT AS total_trips FROM city_days GROUP BY ALL
