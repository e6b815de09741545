-- The raw weather in load order, cut into four.
WITH numbered AS (
    SELECT _load_timestamp AS loaded_at, greatest(1, count(*) OVER () // 4) AS size,
           row_number() OVER (ORDER BY _load_timestamp) - 1 AS place
    FROM raw_weather
)
SELECT least(place // size + 1, 4)::INTEGER AS chunk, count(*) AS row_count,
       min(loaded_at) AS first_load, max(loaded_at) AS last_load
FROM numbered
GROUP BY ALL
