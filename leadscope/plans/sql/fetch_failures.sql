-- fetch_failures: final SELECT over the common table expressions of archive_facts.sql.
SELECT CAST(fetch_time AS DATE) AS fetch_date, http_status, count(*) AS failures FROM decoded
WHERE http_status IS NULL OR http_status <> 200 GROUP BY 1, 2
