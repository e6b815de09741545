-- Card trips that end outside every real service area.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, dolocationid
FROM trips
ANTI JOIN taxi_zones ON dolocationid = locationid AND service_zone <> 'N/A'
WHERE payment_type = 1 AND dolocationid IS NOT NULL
