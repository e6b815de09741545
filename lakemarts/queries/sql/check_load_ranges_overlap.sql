-- Loads whose last pickup lies after the first pickup of the next load.
SELECT *, lead(lower_bound) OVER (ORDER BY lower_bound, upper_bound) AS next_lower_bound
FROM (
    SELECT min(pickup) AS lower_bound, max(pickup) AS upper_bound
    FROM trips
    GROUP BY _load_timestamp
)
QUALIFY upper_bound > next_lower_bound
