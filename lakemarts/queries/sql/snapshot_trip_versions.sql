-- Each delivery that changes a trip's charges, and how long it held.
WITH rounded AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_id,
           round(total_amount, 2) AS total_amount, round(fare_amount, 2) AS fare_amount,
           round(tip_amount, 2) AS tip_amount, payment_type, _load_timestamp AS valid_from
    FROM trips
),
deliveries AS (
    SELECT *, (total_amount, fare_amount, tip_amount, payment_type) AS tracked
    FROM rounded
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, valid_from
        ORDER BY total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST,
                 tip_amount DESC NULLS LAST, payment_type DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *
    FROM deliveries
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY trip_id ORDER BY valid_from)
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       (row_number() OVER in_order)::INT AS version, total_amount, fare_amount, tip_amount,
       payment_type, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY trip_id ORDER BY valid_from)
