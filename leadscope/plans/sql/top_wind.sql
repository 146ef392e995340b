-- top_wind: final SELECT over the common table expressions of archive_facts.sql.
SELECT time, longitude, latitude, fetch_time, wind_speed_10m FROM weather
ORDER BY wind_speed_10m DESC NULLS LAST, time, latitude, longitude, fetch_time LIMIT 5
