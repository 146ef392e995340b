-- rmse_by_lead: final SELECT over the common table expressions of archive_facts.sql.
SELECT lead_time, sqrt(avg((actual_temp - predicted_temp) ^ 2)) AS rmse, count(actual_temp - predicted_temp) AS valid_count
FROM pairs GROUP BY lead_time
