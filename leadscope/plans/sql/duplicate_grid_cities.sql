-- duplicate_grid_cities: final SELECT over the common table expressions of archive_facts.sql.
SELECT latitude, longitude, list_sort(list(DISTINCT city_name)) AS names,
       (SELECT min(d.city_id) FROM dim_cities d WHERE d.latitude = c.latitude AND d.longitude = c.longitude) AS kept_city_id
FROM city_config c WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude HAVING count(DISTINCT city_name) >= 2
