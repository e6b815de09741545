-- The dropoff zones of card trips, ranked by frequency.
SELECT dolocationid AS value, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, dolocationid NULLS LAST) AS position
FROM trips
WHERE payment_type = 1
GROUP BY dolocationid
