-- The landed trip records that convert, typed.
SELECT file_name, row_no, vendorid::BIGINT AS vendorid,
       coalesce(try_cast(tpep_pickup_datetime AS BIGINT),
                epoch_us(try_cast(tpep_pickup_datetime AS TIMESTAMP))) AS tpep_pickup_datetime,
       coalesce(try_cast(tpep_dropoff_datetime AS BIGINT),
                epoch_us(try_cast(tpep_dropoff_datetime AS TIMESTAMP))) AS tpep_dropoff_datetime,
       passenger_count::BIGINT AS passenger_count, trip_distance::DOUBLE AS trip_distance,
       ratecodeid::BIGINT AS ratecodeid, store_and_fwd_flag,
       COLUMNS('locationid$|^payment_type$')::BIGINT,
       COLUMNS('^extra$|_(amount|tax|surcharge|fee)$')::DOUBLE
FROM landed_trips
ANTI JOIN rejected_trip_rows USING (file_name, row_no)
