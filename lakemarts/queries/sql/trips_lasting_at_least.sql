-- Trips that last at least each number of minutes in a day.
WITH durations AS (SELECT duration, count(*) AS n FROM trips GROUP BY ALL)
SELECT generated_number, coalesce(sum(n), 0)::BIGINT AS trip_count
FROM generate_series(1, 1440) AS series(generated_number)
LEFT JOIN durations ON duration >= generated_number
GROUP BY ALL
