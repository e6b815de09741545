-- Each reading whose clock hour has pickups, with that hour's demand.
SELECT * FROM trip_hours JOIN readings ON trip_hour = observation_hour
