-- error_by_hour_of_day: final SELECT over the common table expressions of archive_facts.sql.
SELECT CAST(hour(time) AS INTEGER) AS hour, avg(abs(actual_temp - predicted_temp)) AS mae, count(*) AS samples_count
FROM pairs GROUP BY 1
