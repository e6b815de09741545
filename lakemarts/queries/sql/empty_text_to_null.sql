-- The landed trips with null for empty text.
SELECT nullif(file_name, '') AS file_name, row_no, file_last_modified,
       nullif(COLUMNS(* EXCLUDE (file_name, row_no, file_last_modified)), '')
FROM landed_trips
