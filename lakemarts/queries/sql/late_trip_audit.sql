-- The trips that a full refresh has and three incremental runs do not.
WITH missed AS (
    SELECT pickup_datetime::DATE AS trip_date, count(*) AS missed_trips,
           sum(total_amount) AS missed_revenue
    FROM (FROM trip_facts EXCEPT ALL FROM after_last_run)
    GROUP BY ALL
),
days AS (SELECT pickup::DATE AS trip_date, count(*) AS all_trips FROM trips GROUP BY ALL)
SELECT * FROM days JOIN missed USING (trip_date)
