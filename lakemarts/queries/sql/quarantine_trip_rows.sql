-- The landed trip records that a load skips.
SELECT * FROM rejected_trip_rows
