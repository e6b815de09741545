-- Days between the first and the last covered day that lack trips or readings.
SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS missing_date
FROM city_days
EXCEPT
SELECT trip_date FROM city_days
