-- Mean daily trips with and without precipitation.
SELECT if(total_precip_in > 0, 'Rainy', 'Dry') AS condition, avg(total_trips) AS avg_daily_trips,
       count(*) AS day_count
FROM city_days
GROUP BY ALL
