-- Each filled field of each landed trip record, with what it converts to.
WITH fields AS (
    SELECT file_name, row_no, unnest(json_keys(record)) AS field,
           generate_subscripts(json_keys(record), 1) AS place,
           unnest(json_extract_string(record, '$.*')) AS text
    FROM (SELECT *, to_json(landed_trips) AS record FROM landed_trips)
),
converted AS (
    SELECT *,
           trim(text, ' ') AS bare,
           try_strptime(bare, '%Y-%m-%d %H:%M:%S') AS moment,
           CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN try_cast(bare AS BIGINT)
                WHEN field LIKE 'tpep%' AND strftime(moment, '%Y-%m-%d %H:%M:%S') = bare
                     AND year(moment) >= 1 THEN epoch_us(moment)
           END AS whole,
           CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE)
           END AS number
    FROM fields
    WHERE text IS NOT NULL AND field NOT IN ('file_name', 'row_no', 'file_last_modified')
)
SELECT *,
       CASE WHEN field = 'store_and_fwd_flag' THEN length(text) <= 1
            WHEN field LIKE 'tpep%' OR field LIKE '%id'
                 OR field IN ('passenger_count', 'payment_type') THEN whole IS NOT NULL
            ELSE number IS NOT NULL END AS converts
FROM converted
