-- The city station's staged readings.
SELECT * FROM readings
