-- The newest reading of every station and hour.
SELECT DISTINCT ON (station_id, observation_hour)
       station_id, observation_hour, observation_timestamp, temperature_f, precipitation_in,
       wind_speed_mph, _load_timestamp
FROM all_readings
ORDER BY observation_timestamp DESC, _load_timestamp DESC, temperature_f DESC NULLS LAST,
         precipitation_in DESC NULLS LAST, wind_speed_mph DESC NULLS LAST
