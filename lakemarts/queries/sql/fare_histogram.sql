-- Trips per payment type and five-dollar bucket.
SELECT payment_type,
       CASE WHEN isnan(fare_amount) THEN NULL WHEN fare_amount < 0 THEN 0
            WHEN fare_amount >= 100 THEN 21
            ELSE floor(fare_amount / 5) + 1 END::BIGINT AS fare_bucket,
       count(*) AS trip_count
FROM trips
GROUP BY ALL
