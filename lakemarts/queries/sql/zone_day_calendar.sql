-- Each zone's trips on each day of the first half of 2026.
WITH calendar AS (
    SELECT unnest(range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS date_day,
           locationid AS zone_id
    FROM taxi_zones
)
SELECT date_day, zone_id, count(trip_id) AS trip_count
FROM calendar
LEFT JOIN trips ON date_day = pickup::DATE AND zone_id = pulocationid
GROUP BY ALL
