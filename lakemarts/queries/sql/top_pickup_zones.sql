-- The ten zone names with the most trips.
SELECT zone AS zone_name, borough, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trips
LEFT JOIN taxi_zones ON pulocationid = locationid
GROUP BY ALL
ORDER BY trip_count DESC, zone_name NULLS LAST, borough NULLS LAST
LIMIT 10
