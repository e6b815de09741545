-- The valid trips under their staged names.
SELECT md5(coalesce(vendorid::VARCHAR, '_dbt_utils_surrogate_key_null_')
           || '-' || tpep_pickup_datetime || '-' || tpep_dropoff_datetime) AS trip_id,
       vendorid AS vendor_id, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
       * EXCLUDE (trip_id, vendorid, pickup, dropoff, tpep_pickup_datetime, tpep_dropoff_datetime,
                  trip_hour, duration)
         RENAME (ratecodeid AS rate_code_id, pulocationid AS pickup_location_id,
                 dolocationid AS dropoff_location_id)
FROM trips
