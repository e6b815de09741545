-- Demand and revenue per pickup day and zone.
SELECT pickup::DATE::TIMESTAMP AS trip_date, pulocationid AS zone_id, zone AS zone_name, borough,
       service_zone, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_distance) AS avg_distance_miles, avg(duration) AS avg_duration_minutes
FROM trips
LEFT JOIN taxi_zones ON pulocationid = locationid
GROUP BY ALL
