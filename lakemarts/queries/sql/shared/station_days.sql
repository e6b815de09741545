-- Daily weather of every station.
WITH counted AS (
    SELECT *,
           observation_hour::DATE::TIMESTAMP AS weather_date,
           count(sky_conditions) OVER (
               PARTITION BY station_id, observation_hour::DATE, sky_conditions
           ) AS sky_count
    FROM all_readings
)
SELECT weather_date, station_id, avg(temperature_f) AS avg_temp_f,
       min(temperature_f) AS min_temp_f, max(temperature_f) AS max_temp_f,
       coalesce(sum(precipitation_in), 0) AS total_precip_in,
       avg(relative_humidity_pct) AS avg_humidity_pct, avg(wind_speed_mph) AS avg_wind_mph,
       first(sky_conditions ORDER BY sky_count DESC, sky_conditions) AS dominant_sky_condition
FROM counted
GROUP BY ALL
