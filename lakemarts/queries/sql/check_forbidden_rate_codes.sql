-- Banned rate codes that occur.
SELECT DISTINCT ratecodeid AS rate_code_id FROM trips WHERE ratecodeid IN (0, 6, 99)
