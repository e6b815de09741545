-- Whether each raw table had a clean load in the six hours before the report.
SELECT table_name,
       table_name IN (
           SELECT table_name FROM load_history
           WHERE status = 'Loaded'
             AND load_time BETWEEN TIMESTAMP '2026-07-01 04:00' AND TIMESTAMP '2026-07-01 10:00'
       ) AS has_recent_load
FROM (VALUES ('raw_trips'), ('raw_weather')) AS raw_tables(table_name)
