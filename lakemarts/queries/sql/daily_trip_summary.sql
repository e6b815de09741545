-- Daily totals, with the unweighted mean of the zones' fares.
SELECT trip_date, sum(trip_count)::BIGINT AS trip_count, sum(total_revenue) AS total_revenue,
       avg(avg_fare) AS avg_fare
FROM zone_days
GROUP BY ALL
