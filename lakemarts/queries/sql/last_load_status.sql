-- Each domain's newest file among those loaded in the week before the report.
SELECT source, max(file_last_modified) AS last_load
FROM (VALUES ('trips'), ('weather')) AS domains(source)
LEFT JOIN load_history ON table_name = 'raw_' || source AND status = 'Loaded'
    AND load_time BETWEEN TIMESTAMP '2026-06-24 10:00' AND TIMESTAMP '2026-07-01 10:00'
GROUP BY ALL
