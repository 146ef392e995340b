-- fetch_gaps: final SELECT over the common table expressions of archive_facts.sql.
SELECT req_latitude, req_longitude, hour + INTERVAL 1 HOUR AS gap_start, following - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour, following) - 1 AS missing_hours
FROM (SELECT *, lead(hour) OVER (PARTITION BY req_latitude, req_longitude ORDER BY hour) AS following
      FROM (SELECT DISTINCT req_latitude, req_longitude, date_trunc('hour', fetch_time) AS hour FROM decoded WHERE reason IS NULL))
WHERE following > hour + INTERVAL 1 HOUR
