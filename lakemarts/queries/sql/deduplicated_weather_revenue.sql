-- Daily trips and revenue by weather, from one row per trip and one reading per hour.
WITH kept_trips AS (
    SELECT DISTINCT ON (trip_id) *
    FROM trips
    ORDER BY _load_timestamp DESC, total_amount DESC NULLS LAST
),
kept_readings AS (
    SELECT DISTINCT ON (observation_hour) *
    FROM labelled_readings
    ORDER BY observation_timestamp DESC, reading_loaded_at DESC, precipitation_in DESC NULLS LAST,
             temperature_f DESC NULLS LAST
)
SELECT pickup::DATE AS trip_date, coalesce(label, 'mild') AS weather_category,
       count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM kept_trips
LEFT JOIN kept_readings ON trip_hour = observation_hour
GROUP BY ALL
