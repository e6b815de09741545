-- The fact table after an incremental run on the first of March.
SELECT * FROM trip_facts WHERE _load_timestamp < TIMESTAMP '2026-03-01'
