-- Readings of every station that have a valid time, in US units.
WITH parsed AS (
    SELECT *,
           try_strptime(date, '%Y-%m-%dT%H:%M:%S') AS taken_at,
           list_transform(
               [temperature, relative_humidity, wind_speed, wind_gust, precipitation, snow_depth],
               lambda text: CASE
                   WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND isfinite(try_cast(text AS DOUBLE))
                   THEN try_cast(text AS DOUBLE)
               END
           ) AS numbers
    FROM raw_weather
)
SELECT station AS station_id, station_name, taken_at AS observation_timestamp,
       date_trunc('hour', taken_at) AS observation_hour,
       numbers[1] * 9 / 5 + 32 AS temperature_f, numbers[2] AS relative_humidity_pct,
       numbers[3] * 2.23694 AS wind_speed_mph, numbers[4] * 2.23694 AS wind_gust_mph,
       if(precipitation = 'T', 0.001, numbers[5] / 25.4) AS precipitation_in,
       numbers[6] / 25.4 AS snow_depth_in, sky_condition AS sky_conditions,
       pres_wx_mw1 AS weather_type, _load_timestamp
FROM parsed
WHERE strftime(taken_at, '%Y-%m-%dT%H:%M:%S') = date AND year(taken_at) >= 1
