-- Daily demand and revenue by pickup zone.
SELECT * FROM zone_days
