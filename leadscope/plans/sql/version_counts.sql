-- version_counts: final SELECT over the common table expressions of archive_facts.sql.
SELECT f.time, f.latitude, f.longitude, count(*) AS versions, min(f.lead_time) AS min_lead, max(f.lead_time) AS max_lead,
       bool_or(a.time IS NOT NULL) AS has_actual
FROM fact_forecast f LEFT JOIN fact_actual a ON a.time = f.time AND a.latitude = f.latitude AND a.longitude = f.longitude
WHERE f.lead_time > 0 GROUP BY f.time, f.latitude, f.longitude
