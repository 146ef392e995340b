-- wind_direction_error: final SELECT over the common table expressions of archive_facts.sql.
SELECT f.lead_time, avg(least(abs(a.wind_direction_10m - f.wind_direction_10m) % 360, 360 - abs(a.wind_direction_10m - f.wind_direction_10m) % 360)) AS mean_angle_error, count(*) AS n
FROM fact_forecast f JOIN fact_actual a ON a.time = f.time AND a.latitude = f.latitude AND a.longitude = f.longitude
JOIN dim_cities d ON d.latitude = f.latitude AND d.longitude = f.longitude
WHERE f.lead_time > 0 AND a.wind_direction_10m IS NOT NULL AND f.wind_direction_10m IS NOT NULL GROUP BY f.lead_time
