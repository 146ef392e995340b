-- rain_brier_by_lead: final SELECT over the common table expressions of archive_facts.sql.
SELECT f.lead_time, avg((f.precipitation_probability / 100.0 - CASE WHEN a.precipitation > 0 THEN 1.0 ELSE 0.0 END) ^ 2) AS brier,
       count(*) AS n, avg(CASE WHEN a.precipitation > 0 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM fact_forecast f JOIN fact_actual a ON a.time = f.time AND a.latitude = f.latitude AND a.longitude = f.longitude
JOIN dim_cities d ON d.latitude = f.latitude AND d.longitude = f.longitude
WHERE f.lead_time > 0 AND f.precipitation_probability IS NOT NULL AND a.precipitation IS NOT NULL GROUP BY f.lead_time
