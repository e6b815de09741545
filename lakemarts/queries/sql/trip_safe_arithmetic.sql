-- Sums that take null as 0, and a ratio that is null for a zero distance.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       list_sum([0, extra, mta_tax, improvement_surcharge, congestion_surcharge, airport_fee,
                 cbd_congestion_fee]) AS surcharges,
       list_sum([0, total_amount, -tip_amount, -tolls_amount]) AS net_amount,
       fare_amount / nullif(trip_distance, 0) AS fare_per_mile
FROM trips
