-- Some columns of the current and the older trips, stacked.
SELECT 'raw_trips' AS source_relation, vendorid, passenger_count::DOUBLE AS passenger_count,
       pulocationid, payment_type, total_amount, cbd_congestion_fee, NULL AS dispatch_note
FROM raw_trips
UNION ALL
SELECT 'legacy_trips', vendorid, passenger_count, pulocationid, payment_type, total_amount, NULL,
       dispatch_note
FROM legacy_trips
