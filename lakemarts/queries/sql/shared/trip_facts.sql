-- Every trip in the layout of the fact table.
SELECT trip_id, vendorid AS vendor_id, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
       duration AS trip_duration_minutes, passenger_count, trip_distance,
       ratecodeid AS rate_code_id, store_and_fwd_flag, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, total_amount,
       _load_timestamp
FROM trips
