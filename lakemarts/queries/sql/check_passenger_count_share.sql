-- Vendor-days on which fewer than nine in ten trips have a passenger count.
SELECT vendorid AS vendor_id, pickup::DATE AS trip_date,
       count(passenger_count) / count(*) AS not_null_proportion
FROM trips
GROUP BY ALL
HAVING 10 * count(passenger_count) < 9 * count(*)
