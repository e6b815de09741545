-- For each trip id, its rows in the last of three batches that has it.
SELECT *
FROM trip_facts
QUALIFY rank() OVER (
    PARTITION BY trip_id
    ORDER BY _load_timestamp < TIMESTAMP '2026-05-01', _load_timestamp < TIMESTAMP '2026-03-01'
) = 1
