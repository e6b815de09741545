-- Each trip with each row-level check that it fails.
WITH failed AS (
    SELECT *, 'not_null' AS check_name, 'total_amount' AS column_name
    FROM trips WHERE total_amount IS NULL
    UNION ALL SELECT *, 'accepted_values', 'payment_type'
              FROM trips WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL SELECT *, 'expression_is_true', 'fare_amount' FROM trips WHERE fare_amount < 0
    UNION ALL SELECT *, 'relationships', 'pulocationid'
              FROM trips ANTI JOIN taxi_zones ON pulocationid = locationid
              WHERE pulocationid IS NOT NULL
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, check_name, column_name FROM failed
