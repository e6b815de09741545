-- Daily demand and weather, with precipitation counted once per zone.
SELECT trip_date, total_trips, total_revenue, avg_temp_f,
       total_precip_in * zone_count AS total_precip_in, weather_category
FROM city_days
