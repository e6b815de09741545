-- Each zone's rows in the facts and in the mart. Null zones do not match.
WITH facts AS (SELECT pulocationid AS zone_id, count(*) AS count_a FROM trips GROUP BY ALL),
mart AS (SELECT pulocationid AS zone_id, count(*) AS count_b FROM trip_readings GROUP BY ALL)
SELECT *, abs(count_a - count_b) AS diff_count FROM facts FULL JOIN mart USING (zone_id)
