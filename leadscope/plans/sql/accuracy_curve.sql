-- accuracy_curve: final SELECT over the common table expressions of archive_facts.sql.
SELECT lead_time AS how_many_hours_before, avg(abs(actual_temp - predicted_temp)) AS error, count(*) AS samples_count
FROM pairs WHERE city_name = (SELECT city_name FROM first_city)
GROUP BY lead_time ORDER BY how_many_hours_before
