-- The landed weather lines that a load skips.
SELECT file_name, line_no, line,
       CASE
           WHEN quotes_closed THEN 'wrong field count'
           WHEN regexp_matches(line, '^(("([^"]|"")*"|[^"|][^|]*|)\|)*"([^"]|"")*"[^"|]')
               THEN 'text after closing quote'
           ELSE 'unclosed quote'
       END AS reason
FROM weather_lines
WHERE NOT loads
