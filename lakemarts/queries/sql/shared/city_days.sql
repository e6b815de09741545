-- The days that have both trips and readings.
WITH demand AS (
    SELECT pickup::DATE::TIMESTAMP AS trip_date, count(*) AS total_trips,
           sum(total_amount) AS total_revenue, count(DISTINCT [pulocationid]) AS zone_count
    FROM trips
    GROUP BY ALL
)
SELECT * FROM demand JOIN weather_days ON trip_date = weather_date
