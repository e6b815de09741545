-- Each landed weather line that is neither a header nor empty, cut into its fields.
WITH cut AS (
    SELECT *, regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^"|][^|]*|)\|', 1) AS pieces
    FROM landed_weather
    WHERE line_no <> 1 AND line <> ''
),
unquoted AS (
    SELECT *,
           array_to_string(pieces, '|') = line AS quotes_closed,
           list_transform(
               pieces, lambda piece: if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece)
           ) AS texts
    FROM cut
)
SELECT file_name, line_no, line, quotes_closed, quotes_closed AND len(texts) = 200 AS loads,
       list_transform(texts, lambda text: if(text IN ('', 'NULL', 'null', 'M'), NULL, text))
           AS fields
FROM unquoted
