-- actual_jumps: final SELECT over the common table expressions of archive_facts.sql.
SELECT a.time, a.latitude, a.longitude, a.temperature_2m, b.temperature_2m AS previous_temp, a.temperature_2m - b.temperature_2m AS jump
FROM fact_actual a JOIN fact_actual b ON b.latitude = a.latitude AND b.longitude = a.longitude AND b.time = a.time - INTERVAL 1 HOUR
WHERE abs(a.temperature_2m - b.temperature_2m) > 8
