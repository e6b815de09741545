-- Daily revenue by zone once every trip has arrived.
SELECT * FROM zone_days
