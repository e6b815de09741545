-- Pairs of a trip id and its number of rows that only the facts or only the mart has.
WITH counts AS (
    SELECT trip_id, count(*) AS num_rows FROM trips GROUP BY ALL
    UNION ALL
    SELECT trip_id, count(*) FROM trip_readings GROUP BY ALL
)
SELECT trip_id, num_rows FROM counts GROUP BY ALL HAVING count(*) = 1
