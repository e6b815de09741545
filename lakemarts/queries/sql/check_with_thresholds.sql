-- The failures of the plausibility checks, graded by their thresholds.
WITH counted AS (
    SELECT count(*) FILTER (payment_type <> 0 AND passenger_count IS NULL) AS passengers_present,
           count(*) FILTER (trip_distance <= 0 OR trip_distance >= 100) AS distance_in_range,
           count(*) FILTER (payment_type = 2 AND tip_amount <> 0) AS cash_has_no_tip,
           count(*) FILTER (fare_amount >= 0 AND total_amount < fare_amount) AS total_covers_fare
    FROM trips
)
SELECT *,
       CASE WHEN failures > 100 THEN 'error' WHEN failures > 10 THEN 'warn'
            ELSE 'pass' END AS status
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME check_name VALUE failures)
