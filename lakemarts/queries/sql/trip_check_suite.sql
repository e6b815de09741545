-- The failures of the trips domain's checks.
WITH repeated_ids AS (SELECT trip_id FROM trips GROUP BY ALL HAVING count(*) > 1),
results(table_name, check_name, column_name, failures) AS (
    SELECT 'stg_trips', 'not_null', unnest(['trip_id', 'pickup_datetime', 'total_amount']),
           count(*) - unnest([count(trip_id), count(pickup), count(total_amount)]) FROM trips
    UNION ALL SELECT unnest(['stg_trips', 'fct_trips']), 'unique', 'trip_id', count(*)
              FROM repeated_ids
    UNION ALL SELECT 'fct_trips', 'not_null', 'trip_id', count(*) FROM trips WHERE trip_id IS NULL
    UNION ALL SELECT 'fct_trips', 'accepted_values', 'payment_type', count(DISTINCT payment_type)
              FROM trips WHERE payment_type NOT BETWEEN 1 AND 6
    UNION ALL SELECT 'fct_trips', 'expression_is_true', 'fare_amount', count(*)
              FROM trips WHERE fare_amount < 0
    UNION ALL SELECT 'fct_trips', 'relationships', 'pickup_location_id', count(pulocationid)
              FROM trips ANTI JOIN taxi_zones ON pulocationid = locationid
    UNION ALL SELECT 'dim_pickup_zones', 'not_null', unnest(['zone_id', 'borough']),
                     count(*) - unnest([count(locationid), count(borough)]) FROM taxi_zones
    UNION ALL SELECT 'dim_pickup_zones', 'unique', 'zone_id', count(*)
              FROM (SELECT locationid FROM taxi_zones GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'agg_daily_revenue_by_zone', 'not_null',
                     unnest(['trip_date', 'zone_id', 'trip_count']),
                     count(*) - unnest([count(trip_date), count(zone_id), count(trip_count)])
              FROM zone_days
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
