-- Mean trips per zone and day for three service areas.
SELECT weather_category, coalesce(avg(trip_count) FILTER (service_zone = 'EWR'), 0) AS ewr,
       coalesce(avg(trip_count) FILTER (service_zone = 'Yellow Zone'), 0) AS yellow_zone,
       coalesce(avg(trip_count) FILTER (service_zone = 'Boro Zone'), 0) AS boro_zone
FROM zone_day_weather
WHERE service_zone IN ('EWR', 'Yellow Zone', 'Boro Zone')
GROUP BY ALL
