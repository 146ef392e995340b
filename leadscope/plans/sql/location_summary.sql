-- location_summary: final SELECT over the common table expressions of archive_facts.sql.
SELECT longitude, latitude, avg(apparent_temperature) AS avg_apparent_temperature,
       max(precipitation_probability) AS max_precipitation_probability FROM weather GROUP BY longitude, latitude
