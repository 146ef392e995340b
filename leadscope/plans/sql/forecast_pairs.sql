-- forecast_pairs: final SELECT over the common table expressions of archive_facts.sql.
SELECT city_id, city_name, country, time, latitude, longitude, fetch_time, lead_time, actual_temp, predicted_temp, error FROM pairs
