-- The landed trip records that hold a field which does not convert, with the first such field.
SELECT file_name, row_no, arg_min(field, place) AS bad_field, arg_min(text, place) AS bad_value
FROM landed_trip_fields
WHERE NOT converts
GROUP BY ALL
