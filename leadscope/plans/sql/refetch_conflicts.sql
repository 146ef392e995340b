-- refetch_conflicts: final SELECT over the common table expressions of archive_facts.sql.
SELECT req_latitude, req_longitude, fetch_time, count(*) AS responses, count(DISTINCT body) AS distinct_bodies,
       arg_min(response_id, (arrival_time, response_id)) AS first_response_id
FROM src WHERE http_status = 200 AND body IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
