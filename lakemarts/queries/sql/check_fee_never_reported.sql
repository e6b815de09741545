-- Vendor-days without any congestion fee.
SELECT vendorid AS vendor_id, pickup::DATE AS trip_date
FROM trips
GROUP BY ALL
HAVING bool_and(cbd_congestion_fee IS NULL)
