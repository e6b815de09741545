-- Zones without a pickup in the week before the report.
SELECT pulocationid AS zone_id, max(pickup) AS most_recent,
       TIMESTAMP '2026-06-24 10:00' AS threshold
FROM trips
GROUP BY pulocationid
HAVING most_recent < threshold
