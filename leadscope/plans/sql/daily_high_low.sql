-- daily_high_low: final SELECT over the common table expressions of archive_facts.sql.
SELECT city_id, CAST(time AS DATE) AS date, fetch_time, city_name, country,
       CAST(time AS DATE) - CAST(fetch_time AS DATE) AS days_ahead, count(*) AS hours,
       max(predicted_temp) AS forecast_high, max(actual_temp) AS actual_high, max(actual_temp) - max(predicted_temp) AS high_error,
       min(predicted_temp) AS forecast_low, min(actual_temp) AS actual_low, min(actual_temp) - min(predicted_temp) AS low_error
FROM pairs WHERE error IS NOT NULL GROUP BY city_id, CAST(time AS DATE), fetch_time, city_name, country
