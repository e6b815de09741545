-- The older trips that fit the raw layout.
SELECT * EXCLUDE (dispatch_note) REPLACE (
           epoch_us(tpep_pickup_datetime) AS tpep_pickup_datetime,
           epoch_us(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
           round(passenger_count)::BIGINT AS passenger_count,
           round(ratecodeid)::BIGINT AS ratecodeid,
           payment_type::BIGINT AS payment_type
       ),
       NULL::DOUBLE AS cbd_congestion_fee
FROM legacy_trips
WHERE (passenger_count IS NULL OR try_cast(passenger_count AS BIGINT) IS NOT NULL)
  AND (ratecodeid IS NULL OR try_cast(ratecodeid AS BIGINT) IS NOT NULL)
  AND coalesce(length(store_and_fwd_flag), 0) <= 1
