-- The raw trips in pickup order, cut into four.
WITH numbered AS (
    SELECT tpep_pickup_datetime AS pickup, greatest(1, count(*) OVER () // 4) AS size,
           row_number() OVER (ORDER BY tpep_pickup_datetime NULLS LAST) - 1 AS place
    FROM raw_trips
)
SELECT least(place // size + 1, 4)::INTEGER AS chunk, count(*) AS row_count,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM numbered
GROUP BY ALL
