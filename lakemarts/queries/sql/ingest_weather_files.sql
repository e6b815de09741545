-- The raw weather table after loading every landed line.
SELECT * FROM loaded_weather_lines
