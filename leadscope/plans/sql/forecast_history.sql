-- forecast_history: final SELECT over the common table expressions of archive_facts.sql.
, city_pairs AS (SELECT * FROM pairs WHERE city_name = (SELECT city_name FROM first_city))
SELECT time, longitude, latitude, actual_temp, fetch_time, predicted_temp, lead_time AS how_many_hours_before,
       error AS error, country, city_name
FROM city_pairs WHERE time = (SELECT time FROM city_pairs GROUP BY time ORDER BY count(*) DESC, time LIMIT 1)
