-- Daily trips and the temperature that it felt like, by the North American wind chill index.
SELECT trip_date, avg_wind_mph, avg_temp_f, total_trips,
       if(avg_temp_f <= 50 AND avg_wind_mph > 3,
          35.74 + 0.6215 * avg_temp_f - 35.75 * pow(avg_wind_mph, 0.16)
          + 0.4275 * avg_temp_f * pow(avg_wind_mph, 0.16),
          avg_temp_f) AS feels_like_f
FROM city_days
