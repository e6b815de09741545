-- The readings of the city's station.
SELECT * FROM all_readings WHERE station_id = 'USW00014732'
