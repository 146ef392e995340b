-- city_rank_24h: final SELECT over the common table expressions of archive_facts.sql.
SELECT city_id, city_name, country, error, valid_count, CAST(rank() OVER (ORDER BY error) AS INTEGER) AS rank
FROM (SELECT city_id, city_name, country, avg(abs(actual_temp - predicted_temp)) AS error, count(abs(actual_temp - predicted_temp)) AS valid_count
      FROM pairs WHERE lead_time = 24 GROUP BY city_id, city_name, country) WHERE error IS NOT NULL
