-- bias_by_lead: final SELECT over the common table expressions of archive_facts.sql.
SELECT lead_time, avg(actual_temp - predicted_temp) AS bias, count(actual_temp - predicted_temp) AS valid_count, count(*) AS samples_count
FROM pairs GROUP BY lead_time
