-- city_coverage: final SELECT over the common table expressions of archive_facts.sql.
SELECT d.city_id, d.city_name, d.country,
       (SELECT count(DISTINCT a.time) FROM fact_actual a WHERE a.latitude = d.latitude AND a.longitude = d.longitude) AS actual_hours,
       (SELECT count(DISTINCT f.time) FROM fact_forecast f
        WHERE f.latitude = d.latitude AND f.longitude = d.longitude AND f.lead_time > 0
          AND f.time <= (SELECT max(w.fetch_time) FROM weather w JOIN dim_cities c ON c.latitude = w.latitude AND c.longitude = w.longitude)
       ) AS forecast_hours,
       (SELECT count(p.error) FROM pairs p WHERE p.city_id = d.city_id) AS scored_pairs
FROM dim_cities d
