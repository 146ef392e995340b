-- daily_error_trend: final SELECT over the common table expressions of archive_facts.sql.
SELECT CAST(time AS DATE) AS target_date, avg(abs(actual_temp - predicted_temp)) AS mae, count(*) AS n, count(DISTINCT city_id) AS cities
FROM pairs WHERE lead_time BETWEEN 1 AND 24 AND actual_temp IS NOT NULL AND predicted_temp IS NOT NULL GROUP BY 1
