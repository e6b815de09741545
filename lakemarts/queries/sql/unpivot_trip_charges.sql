-- One row per trip and charge.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, field_name, value
FROM trips UNPIVOT INCLUDE NULLS (
    value FOR field_name IN (fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                             improvement_surcharge, congestion_surcharge, airport_fee,
                             cbd_congestion_fee)
)
