-- persistence_skill: final SELECT over the common table expressions of archive_facts.sql.
SELECT p.lead_time, avg(abs(error)) AS mae_forecast, avg(abs(actual_temp - b.temperature_2m)) AS mae_persistence,
       1 - avg(abs(error)) / nullif(avg(abs(actual_temp - b.temperature_2m)), 0) AS skill, count(*) AS n
FROM pairs p JOIN fact_actual b ON b.time = p.fetch_time AND b.latitude = p.latitude AND b.longitude = p.longitude
WHERE p.error IS NOT NULL AND b.temperature_2m IS NOT NULL GROUP BY p.lead_time
