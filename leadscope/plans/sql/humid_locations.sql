-- humid_locations: final SELECT over the common table expressions of archive_facts.sql.
SELECT longitude, latitude FROM weather GROUP BY longitude, latitude HAVING avg(relative_humidity_2m) > 75
