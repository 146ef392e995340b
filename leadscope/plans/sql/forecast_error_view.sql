-- forecast_error_view: final SELECT over the common table expressions of archive_facts.sql.
SELECT f.city_id, f.time, f.fetch_time, f.lead_time, f.temperature_2m AS predicted, a.temperature_2m AS actual,
       f.temperature_2m - a.temperature_2m AS error, abs(f.temperature_2m - a.temperature_2m) AS abs_error
FROM (SELECT d.city_id, x.* FROM fact_forecast x JOIN dim_cities d ON d.latitude = x.latitude AND d.longitude = x.longitude) f
JOIN (SELECT d.city_id, x.* FROM fact_actual x JOIN dim_cities d ON d.latitude = x.latitude AND d.longitude = x.longitude) a
  ON a.city_id = f.city_id AND a.time = f.time
