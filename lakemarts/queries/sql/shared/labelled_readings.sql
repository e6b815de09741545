-- The city's readings with the category that each gives its hour.
SELECT * RENAME (_load_timestamp AS reading_loaded_at),
       CASE WHEN precipitation_in > 0 THEN 'rainy' WHEN temperature_f < 32 THEN 'freezing'
            WHEN temperature_f < 45 THEN 'cold' WHEN temperature_f > 75 THEN 'hot' END AS label
FROM readings
