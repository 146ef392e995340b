-- warm_hours: final SELECT over the common table expressions of archive_facts.sql.
SELECT time, latitude, longitude, fetch_time, temperature_2m, wind_speed_10m FROM weather
WHERE temperature_2m > 10 ORDER BY time, latitude, longitude, fetch_time LIMIT 15
