-- Card and cash shares of all pairs of a trip and a reading.
SELECT weather_category, 100 * avg(if(payment_type = 1, 1, 0)) AS credit_card_pct,
       100 * avg(if(payment_type = 2, 1, 0)) AS cash_pct
FROM trip_readings
GROUP BY ALL
