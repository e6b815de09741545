-- Readings of any station outside -30 to 120 °F.
SELECT station_id, observation_timestamp, temperature_f
FROM all_readings
WHERE temperature_f NOT BETWEEN -30 AND 120
