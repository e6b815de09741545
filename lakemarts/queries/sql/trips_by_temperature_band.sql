-- Trips per five-degree band of daily mean temperature.
WITH banded AS (SELECT floor(avg_temp_f / 5)::BIGINT * 5 AS band_low, total_trips FROM city_days)
SELECT band_low, band_low || '–' || (band_low + 5) || '°F' AS temp_range,
       sum(total_trips)::BIGINT AS total_trips
FROM banded
GROUP BY ALL
