-- What loading does with each landed file.
WITH records AS (
    SELECT 'raw_trips' AS table_name, file_name, file_last_modified, bad_field IS NULL AS loads
    FROM landed_trips LEFT JOIN rejected_trip_rows USING (file_name, row_no)
    UNION ALL
    SELECT 'raw_weather', file_name, file_last_modified, loads
    FROM landed_weather LEFT JOIN weather_lines USING (file_name, line_no)
)
SELECT table_name, file_name, max(file_last_modified) AS file_last_modified,
       CASE WHEN coalesce(bool_and(loads), true) THEN 'Loaded'
            WHEN bool_or(loads) THEN 'Partially loaded' ELSE 'Load failed' END AS status,
       count(*) FILTER (loads) AS row_count, count(*) FILTER (NOT loads) AS error_count
FROM records
GROUP BY table_name, file_name
