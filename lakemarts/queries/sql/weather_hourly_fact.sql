-- The published columns of the city station's readings.
SELECT * EXCLUDE (observation_timestamp, wind_gust_mph, snow_depth_in, _load_timestamp)
FROM readings
