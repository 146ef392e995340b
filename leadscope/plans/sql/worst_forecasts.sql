-- worst_forecasts: final SELECT over the common table expressions of archive_facts.sql.
SELECT city_id, city_name, time, latitude, longitude, fetch_time, lead_time, actual_temp, predicted_temp, abs(error) AS abs_error
FROM pairs WHERE actual_temp IS NOT NULL AND predicted_temp IS NOT NULL
ORDER BY abs(error) DESC, time, latitude, longitude, fetch_time LIMIT 20
