-- Raw trips with possible times, with their key, timestamps and duration.
SELECT *,
       md5(coalesce(vendorid::VARCHAR, '') || '-' || tpep_pickup_datetime
           || '-' || tpep_dropoff_datetime) AS trip_id,
       make_timestamp(tpep_pickup_datetime) AS pickup,
       make_timestamp(tpep_dropoff_datetime) AS dropoff,
       date_trunc('hour', pickup) AS trip_hour,
       date_diff('minute', date_trunc('minute', pickup), date_trunc('minute', dropoff)) AS duration
FROM raw_trips
WHERE tpep_dropoff_datetime > tpep_pickup_datetime
