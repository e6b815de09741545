-- The city station's names. The constants are its fixed descriptive attributes.
SELECT DISTINCT station_id, station_name, 'LaGuardia Airport' AS common_name, 'LGA' AS iata_code,
       40.7769::DOUBLE AS latitude, -73.8740::DOUBLE AS longitude, 'Queens, New York' AS city
FROM readings
