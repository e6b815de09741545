-- Cash and card trips per zone-day. Null zones do not match.
WITH counts AS (
    SELECT pickup::DATE AS trip_date, pulocationid AS zone_id, payment_type, count(*) AS n
    FROM trips
    GROUP BY ALL
)
SELECT trip_date, zone_id, cash.n AS count_a, card.n AS count_b,
       if(cash.n >= card.n, greatest(cash.n - card.n, 1), 0) AS row_count_delta
FROM (SELECT * FROM counts WHERE payment_type = 2) AS cash
FULL JOIN (SELECT * FROM counts WHERE payment_type = 1) AS card USING (trip_date, zone_id)
