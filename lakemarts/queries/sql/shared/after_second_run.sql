-- The fact table after a further incremental run on the first of May.
SELECT * FROM after_first_run
UNION ALL
SELECT * FROM trip_facts
WHERE _load_timestamp < TIMESTAMP '2026-05-01'
  AND pickup_datetime > ALL (SELECT pickup_datetime FROM after_first_run ORDER BY 1 DESC LIMIT 1)
