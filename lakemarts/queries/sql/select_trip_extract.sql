-- The raw trips without three columns, under prefixed names.
SELECT COLUMNS(* EXCLUDE (tip_amount, payment_type, _load_timestamp)) AS 'src_\0' FROM raw_trips
