-- Readings that are not one hour after their station's previous reading.
SELECT station_id, observation_hour,
       lag(observation_hour) OVER (PARTITION BY station_id ORDER BY observation_hour)
           AS previous_observation_hour
FROM all_readings
QUALIFY observation_hour <> previous_observation_hour + INTERVAL 1 HOUR
