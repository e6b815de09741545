-- Trips per payment type for every zone-day.
SELECT pickup::DATE AS trip_date, pulocationid AS zone_id,
       count(*) FILTER (payment_type = 1) AS payment_1,
       count(*) FILTER (payment_type = 2) AS payment_2,
       count(*) FILTER (payment_type = 3) AS payment_3,
       count(*) FILTER (payment_type = 4) AS payment_4,
       count(*) FILTER (payment_type = 5) AS payment_5,
       count(*) FILTER (payment_type = 6) AS payment_6
FROM trips
GROUP BY ALL
