-- Host, path and campaign source of each address.
WITH stripped AS (
    SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS address,
           replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '')
               AS site
    FROM pages
)
SELECT page_id, string_split_regex(site, '[/?]')[1] AS url_host,
       CASE WHEN contains(address, '/') THEN string_split(address[instr(address, '/') + 1:], '?')[1]
            WHEN contains(address, '?') THEN '' ELSE address END AS url_path,
       nullif(string_split(string_split(url, 'utm_source=')[2], '&')[1], '') AS utm_source
FROM stripped
