-- The fact table after three incremental runs.
SELECT * FROM after_last_run
