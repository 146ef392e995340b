-- mae_by_lead_day: final SELECT over the common table expressions of archive_facts.sql.
SELECT CAST(floor(lead_time / 24) AS BIGINT) AS lead_day, avg(abs(actual_temp - predicted_temp)) AS error, count(*) AS samples_count
FROM pairs GROUP BY 1 ORDER BY 1
