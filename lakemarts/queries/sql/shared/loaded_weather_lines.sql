-- The kept fields of the weather lines that load.
SELECT file_name, line_no, fields[1] AS station, fields[2] AS station_name, fields[3] AS date,
       fields[12] AS temperature, fields[42] AS wind_speed, fields[48] AS wind_gust,
       fields[54] AS precipitation, fields[60] AS relative_humidity, fields[126] AS snow_depth,
       fields[150] AS sky_condition, fields[72] AS pres_wx_mw1
FROM weather_lines
WHERE loads
