-- clean_hourly: final SELECT over the common table expressions of archive_facts.sql.
SELECT * EXCLUDE (arrival_time) FROM clean_rows
