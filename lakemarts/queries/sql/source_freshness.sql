-- Each raw table's size, and the age of its latest load at the time of the report.
WITH sizes(table_name, row_count, last_loaded_at) AS (
    SELECT 'raw_trips', count(*), max(_load_timestamp) FROM raw_trips
    UNION ALL
    SELECT 'raw_weather', count(*), max(_load_timestamp) FROM raw_weather
)
SELECT *,
       (epoch_us(TIMESTAMP '2026-07-01 10:00') - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 24 THEN 'error'
            WHEN age_hours > 6 THEN 'warn' ELSE 'pass' END AS status
FROM sizes
