-- country_error: final SELECT over the common table expressions of archive_facts.sql.
SELECT country, sum(s) / nullif(sum(v), 0) AS error, CAST(sum(v) AS BIGINT) AS valid_count, count(city_id) AS cities
FROM (SELECT city_id, country, sum(abs(actual_temp - predicted_temp)) AS s, count(abs(actual_temp - predicted_temp)) AS v
      FROM pairs WHERE lead_time = 24 GROUP BY city_id, city_name, country) GROUP BY country
