-- late_arrivals: final SELECT over the common table expressions of archive_facts.sql.
SELECT response_id, file_name, fetch_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(fetch_time)) / 60000000.0 AS delay_minutes
FROM decoded WHERE (epoch_us(arrival_time) - epoch_us(fetch_time)) / 60000000.0 > 60
