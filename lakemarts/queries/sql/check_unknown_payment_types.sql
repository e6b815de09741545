-- Payment codes outside 1 to 6.
SELECT payment_type, count(*) AS n_records
FROM trips
WHERE payment_type NOT BETWEEN 1 AND 6
GROUP BY ALL
