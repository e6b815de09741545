-- Unweighted means of the zone-days' tips and tip rates.
SELECT weather_category, avg(avg_tip) AS avg_tip,
       avg(avg_tip / avg_fare) FILTER (avg_fare > 0) AS avg_tip_rate
FROM zone_day_weather
GROUP BY ALL
