-- The trips and revenue that each published table should show for a day.
WITH hours AS (SELECT observation_hour AS trip_hour, count(*) AS copies FROM readings GROUP BY ALL),
days AS (SELECT DISTINCT trip_hour::DATE AS read_on FROM hours)
SELECT pickup::DATE AS trip_date, count(*) AS fact_trips, count(*) AS zone_trips,
       count(read_on) AS daily_mart_trips, sum(coalesce(copies, 0))::BIGINT AS hourly_mart_trips,
       sum(coalesce(copies, 1))::BIGINT AS detail_trips, sum(total_amount) AS fact_revenue,
       sum(total_amount * coalesce(copies, 1)) AS detail_revenue
FROM trips
LEFT JOIN hours USING (trip_hour)
LEFT JOIN days ON pickup::DATE = read_on
GROUP BY ALL
