-- Raw weather rows whose sky condition holds nothing but spaces.
SELECT station, date, sky_condition, _load_timestamp
FROM raw_weather
WHERE regexp_full_match(sky_condition, ' *')
