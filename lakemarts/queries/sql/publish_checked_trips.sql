-- What becomes of the raw trips of each load day.
WITH judged AS (
    SELECT *,
           CASE WHEN (tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE THEN 'bad_times'
                WHEN total_amount IS NULL THEN 'null_total'
                WHEN payment_type NOT BETWEEN 1 AND 6 THEN 'bad_payment_type'
                WHEN fare_amount < 0 THEN 'negative_fare'
                WHEN pulocationid IS NOT NULL AND locationid IS NULL THEN 'unknown_zone'
           END AS fault
    FROM raw_trips
    LEFT JOIN taxi_zones ON pulocationid = locationid
),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY fault, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime
               ORDER BY _load_timestamp DESC, total_amount DESC
           ) AS place
    FROM judged
)
SELECT _load_timestamp::DATE AS load_date,
       coalesce(fault, if(place = 1, 'published', 'superseded')) AS outcome,
       count(*) AS row_count, sum(total_amount) AS total_revenue
FROM ranked
GROUP BY ALL
