-- count_rainy_low_pressure: final SELECT over the common table expressions of archive_facts.sql.
SELECT count(*) AS rows FROM weather WHERE rain > 0 AND pressure_msl < 1005
