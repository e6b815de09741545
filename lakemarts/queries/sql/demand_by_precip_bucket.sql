-- Mean trips per intensity of precipitation. The limits are inches in an hour.
WITH bucketed AS (
    SELECT trip_count,
           CASE WHEN precipitation_in = 0 THEN 0 WHEN precipitation_in <= 0.1 THEN 1
                WHEN precipitation_in <= 0.25 THEN 2 WHEN precipitation_in <= 0.5 THEN 3
                ELSE 4 END AS sort_key
    FROM hour_readings
)
SELECT ['0 (dry)', '0–0.1"', '0.1–0.25"', '0.25–0.5"', '>0.5"'][sort_key + 1] AS precip_bucket,
       sort_key, avg(trip_count) AS avg_trips
FROM bucketed
GROUP BY ALL
