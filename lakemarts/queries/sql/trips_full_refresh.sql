-- The fact table with every trip.
SELECT * FROM trip_facts
