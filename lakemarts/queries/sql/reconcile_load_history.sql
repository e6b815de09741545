-- Loads with another number of rows in the raw table than in the history.
WITH held(table_name, load_time, held_rows) AS (
    SELECT 'raw_trips', _load_timestamp, count(*) FROM raw_trips GROUP BY ALL
    UNION ALL
    SELECT 'raw_weather', _load_timestamp, count(*) FROM raw_weather GROUP BY ALL
),
logged AS (
    SELECT table_name, load_time, sum(row_count) AS noted_rows
    FROM load_history
    WHERE table_name IN ('raw_trips', 'raw_weather') AND status IN ('Loaded', 'Partially loaded')
    GROUP BY ALL
)
SELECT table_name, load_time, coalesce(held_rows, 0) AS stored_rows,
       coalesce(noted_rows, 0)::BIGINT AS logged_rows
FROM held FULL JOIN logged USING (table_name, load_time)
WHERE stored_rows <> logged_rows
