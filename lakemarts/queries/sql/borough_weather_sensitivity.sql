-- Each borough's mean trips per zone on dry and on rainy days.
WITH means AS (
    SELECT borough, coalesce(avg(trip_count) FILTER (total_precip_in <= 0), 0) AS dry,
           coalesce(avg(trip_count) FILTER (total_precip_in > 0), 0) AS rainy
    FROM zone_day_weather
    GROUP BY ALL
)
SELECT *, (rainy - dry) / nullif(dry, 0) * 100 AS delta_pct FROM means
