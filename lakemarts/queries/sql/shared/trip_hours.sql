-- Demand per clock hour.
SELECT trip_hour, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance_miles
FROM trips
GROUP BY ALL
