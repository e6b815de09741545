-- Totals over the days with trips and weather, with precipitation counted once per zone.
SELECT coalesce(sum(total_trips), 0)::BIGINT AS total_trips, sum(total_revenue) AS total_revenue,
       avg(avg_temp_f) AS avg_temp_f, sum(total_precip_in * zone_count) AS total_precip_in
FROM city_days
