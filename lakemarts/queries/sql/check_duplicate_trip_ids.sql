-- Trip ids that several trips hold.
SELECT trip_id, count(*) AS n_records FROM trips GROUP BY ALL HAVING n_records > 1
