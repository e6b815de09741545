-- Overall totals, with the unweighted mean of the daily fares.
WITH days AS (SELECT avg(avg_fare) AS fare FROM zone_days GROUP BY trip_date)
SELECT count(*) AS total_trips, sum(total_amount) AS total_revenue,
       (SELECT avg(fare) FROM days) AS avg_fare
FROM trips
