-- The rows that each raw table received per day.
SELECT 'raw_trips' AS source_relation, _load_timestamp::DATE AS load_date, count(*) AS row_count,
       count(vendorid) AS with_vendor, 0 AS with_station
FROM raw_trips
GROUP BY load_date
UNION ALL
SELECT 'raw_weather', _load_timestamp::DATE AS load_date, count(*), 0, count(station)
FROM raw_weather
GROUP BY load_date
