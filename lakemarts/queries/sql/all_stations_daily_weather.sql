-- Daily weather of every station.
SELECT * FROM station_days
