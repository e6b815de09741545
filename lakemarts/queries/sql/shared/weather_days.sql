-- The city's daily weather with its category.
SELECT *,
       CASE WHEN total_precip_in > 0.1 THEN 'rainy' WHEN max_temp_f < 32 THEN 'freezing'
            WHEN max_temp_f < 50 THEN 'cold' WHEN max_temp_f >= 85 THEN 'hot'
            ELSE 'mild' END AS weather_category
FROM station_days
WHERE station_id = 'USW00014732'
