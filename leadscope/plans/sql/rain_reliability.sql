-- rain_reliability: final SELECT over the common table expressions of archive_facts.sql.
SELECT CAST(least(floor(chance / 10), 9) AS INTEGER) AS band, count(*) AS n, avg(chance / 100) AS mean_forecast,
       avg(CASE WHEN fell > 0 THEN 1.0 ELSE 0.0 END) AS observed_freq
FROM (SELECT f.precipitation_probability AS chance, a.precipitation AS fell
      FROM fact_forecast f JOIN fact_actual a ON a.time = f.time AND a.latitude = f.latitude AND a.longitude = f.longitude
      JOIN dim_cities d ON d.latitude = f.latitude AND d.longitude = f.longitude WHERE f.lead_time > 0)
WHERE chance IS NOT NULL AND fell IS NOT NULL GROUP BY 1
