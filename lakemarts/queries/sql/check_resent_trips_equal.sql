-- What the first and the latest delivery of each trip do not have in common.
WITH deliveries AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, payment_type,
           round(tip_amount, 2) AS tip_amount, round(total_amount, 2) AS total_amount,
           _load_timestamp = min(_load_timestamp) OVER (PARTITION BY trip_id) AS is_first,
           _load_timestamp = max(_load_timestamp) OVER (PARTITION BY trip_id) AS is_latest
    FROM trips
),
earliest AS (SELECT * EXCLUDE (is_first, is_latest) FROM deliveries WHERE is_first),
latest AS (SELECT * EXCLUDE (is_first, is_latest) FROM deliveries WHERE is_latest)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM earliest EXCEPT FROM latest)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM latest EXCEPT FROM earliest)
