-- Hourly demand once every trip has arrived.
SELECT * FROM trip_hours
