-- error_by_measure_day: final SELECT over the common table expressions of archive_facts.sql.
SELECT measure, lead_time // 24 AS lead_day,
       avg(CASE WHEN measure LIKE 'wind_direction%' THEN least(abs(a - f) % 360, 360 - abs(a - f) % 360) ELSE abs(a - f) END) AS mae,
       count(a - f) AS valid_count
FROM (SELECT f.lead_time, unnest([
             {'measure': 'temperature_2m', 'a': a.temperature_2m, 'f': f.temperature_2m},
             {'measure': 'relative_humidity_2m', 'a': a.relative_humidity_2m, 'f': f.relative_humidity_2m},
             {'measure': 'apparent_temperature', 'a': a.apparent_temperature, 'f': f.apparent_temperature},
             {'measure': 'precipitation', 'a': a.precipitation, 'f': f.precipitation},
             {'measure': 'precipitation_probability', 'a': a.precipitation_probability, 'f': f.precipitation_probability},
             {'measure': 'rain', 'a': a.rain, 'f': f.rain},
             {'measure': 'pressure_msl', 'a': a.pressure_msl, 'f': f.pressure_msl},
             {'measure': 'wind_speed_10m', 'a': a.wind_speed_10m, 'f': f.wind_speed_10m},
             {'measure': 'wind_direction_10m', 'a': a.wind_direction_10m, 'f': f.wind_direction_10m},
             {'measure': 'wind_direction_80m', 'a': a.wind_direction_80m, 'f': f.wind_direction_80m},
             {'measure': 'wind_speed_80m', 'a': a.wind_speed_80m, 'f': f.wind_speed_80m}
      ], recursive := true)
      FROM fact_forecast f JOIN fact_actual a ON a.time = f.time AND a.latitude = f.latitude AND a.longitude = f.longitude
      JOIN dim_cities d ON d.latitude = f.latitude AND d.longitude = f.longitude
      WHERE f.lead_time > 0)
GROUP BY 1, 2
