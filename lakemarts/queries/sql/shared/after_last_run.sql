-- The fact table after a last incremental run that sees every raw row.
SELECT * FROM after_second_run
UNION ALL
SELECT * FROM trip_facts
WHERE pickup_datetime > ALL (SELECT pickup_datetime FROM after_second_run ORDER BY 1 DESC LIMIT 1)
