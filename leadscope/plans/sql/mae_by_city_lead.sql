-- mae_by_city_lead: final SELECT over the common table expressions of archive_facts.sql.
SELECT city_id, city_name, country, lead_time AS how_many_hours_before,
       avg(abs(actual_temp - predicted_temp)) AS error, count(*) AS samples_count,
       sum(abs(actual_temp - predicted_temp)) AS abs_error_sum, count(abs(actual_temp - predicted_temp)) AS valid_count
FROM pairs GROUP BY city_id, city_name, country, lead_time
