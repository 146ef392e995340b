-- Facts derived from the response archive, for DuckDB over the raw tables.
-- Defines, as common table expressions: decoded (one row per response with
-- its load verdict), clean_rows (the cleaned hourly frame with arrival
-- order), facts (both fact tables with a fact column), fact_actual,
-- fact_forecast, weather (all stored rows) and pairs (scored temperature
-- pairs with their city).  A query appends its final SELECT.
WITH src AS (
    SELECT response_id, file_name, arrival_time, req_latitude, req_longitude, http_status, error, body,
           try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2}_\d{2}-\d{2})', 1), '%Y-%m-%d_%H-%M') AS fetch_time
    FROM raw_responses
),
arr AS (
    SELECT *,
           CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN
                CASE json_type(body) WHEN 'ARRAY' THEN body::JSON WHEN 'OBJECT' THEN ('[' || body || ']')::JSON END
           END AS payload
    FROM src
),
objs AS (
    SELECT response_id, arrival_time, fetch_time,
           unnest(json_extract(payload, '$[*]')) AS loc,
           generate_subscripts(json_extract(payload, '$[*]'), 1) - 1 AS position
    FROM arr
    WHERE payload IS NOT NULL
),
located AS (
    SELECT response_id, arrival_time, fetch_time, position,
           TRY_CAST(json_extract(loc, '$.latitude') AS DOUBLE) AS latitude,
           TRY_CAST(json_extract(loc, '$.longitude') AS DOUBLE) AS longitude,
           from_json(json_extract(loc, '$.hourly'), '{"time":["VARCHAR"],"temperature_2m":["DOUBLE"],"relative_humidity_2m":["DOUBLE"],"apparent_temperature":["DOUBLE"],"precipitation":["DOUBLE"],"precipitation_probability":["DOUBLE"],"rain":["DOUBLE"],"pressure_msl":["DOUBLE"],"wind_speed_10m":["DOUBLE"],"wind_direction_10m":["DOUBLE"],"wind_direction_80m":["DOUBLE"],"wind_speed_80m":["DOUBLE"]}') AS h
    FROM objs
    WHERE json_extract(loc, '$.hourly') IS NOT NULL AND json_type(json_extract(loc, '$.hourly')) <> 'NULL'
),
loc_checks AS (
    SELECT response_id,
           count(*) AS n_located,
           bool_or(h.time IS NULL OR len(list_filter(h.time, lambda t: t IS NULL OR TRY_CAST(t AS TIMESTAMP) IS NULL
                   OR regexp_matches(t, '[T ]24:'))) > 0) AS bad_time,
           bool_or((h.temperature_2m IS NOT NULL AND len(h.temperature_2m) <> len(h.time))
        OR (h.relative_humidity_2m IS NOT NULL AND len(h.relative_humidity_2m) <> len(h.time))
        OR (h.apparent_temperature IS NOT NULL AND len(h.apparent_temperature) <> len(h.time))
        OR (h.precipitation IS NOT NULL AND len(h.precipitation) <> len(h.time))
        OR (h.precipitation_probability IS NOT NULL AND len(h.precipitation_probability) <> len(h.time))
        OR (h.rain IS NOT NULL AND len(h.rain) <> len(h.time))
        OR (h.pressure_msl IS NOT NULL AND len(h.pressure_msl) <> len(h.time))
        OR (h.wind_speed_10m IS NOT NULL AND len(h.wind_speed_10m) <> len(h.time))
        OR (h.wind_direction_10m IS NOT NULL AND len(h.wind_direction_10m) <> len(h.time))
        OR (h.wind_direction_80m IS NOT NULL AND len(h.wind_direction_80m) <> len(h.time))
        OR (h.wind_speed_80m IS NOT NULL AND len(h.wind_speed_80m) <> len(h.time))) AS unequal,
           sum(coalesce(len(h.time), 0)) AS n_hours
    FROM located
    GROUP BY response_id
),
decoded AS (
    SELECT a.response_id, a.file_name, a.arrival_time, a.req_latitude, a.req_longitude, a.http_status,
           a.error, a.body, a.fetch_time,
           CASE WHEN a.http_status IS NULL OR a.http_status <> 200 THEN 'request_failed'
                WHEN a.payload IS NULL THEN 'unparseable'
                WHEN coalesce(c.n_located, 0) = 0 THEN 'no_locations'
                WHEN c.bad_time THEN 'bad_time'
                WHEN c.unequal THEN 'unequal_lengths'
                WHEN c.n_hours = 0 THEN 'no_locations'
                WHEN a.fetch_time IS NULL THEN 'bad_stamp'
           END AS reason
    FROM arr a LEFT JOIN loc_checks c USING (response_id)
),
entries AS (
    SELECT l.response_id, l.arrival_time, l.fetch_time, l.position, l.latitude, l.longitude,
           i.i AS hour_index,
           TRY_CAST(l.h.time[i.i + 1] AS TIMESTAMP) AS time,
           l.h.temperature_2m[i.i + 1] AS temperature_2m,
           l.h.relative_humidity_2m[i.i + 1] AS relative_humidity_2m,
           l.h.apparent_temperature[i.i + 1] AS apparent_temperature,
           l.h.precipitation[i.i + 1] AS precipitation,
           l.h.precipitation_probability[i.i + 1] AS precipitation_probability,
           l.h.rain[i.i + 1] AS rain,
           l.h.pressure_msl[i.i + 1] AS pressure_msl,
           l.h.wind_speed_10m[i.i + 1] AS wind_speed_10m,
           l.h.wind_direction_10m[i.i + 1] AS wind_direction_10m,
           l.h.wind_direction_80m[i.i + 1] AS wind_direction_80m,
           l.h.wind_speed_80m[i.i + 1] AS wind_speed_80m
    FROM located l
    JOIN decoded d ON d.response_id = l.response_id AND d.reason IS NULL,
    LATERAL (SELECT unnest(range(len(l.h.time))) AS i) i
),
first_entries AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY response_id, time, latitude, longitude
                               ORDER BY position, hour_index) = 1
),
clean_rows AS (
    SELECT response_id, arrival_time, time,
           CASE WHEN CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END < -40.0 THEN -40.0 WHEN CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END > 60.0 THEN 60.0 ELSE CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END END AS temperature_2m,
           CASE WHEN CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END < 0.0 THEN 0.0 WHEN CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END > 100.0 THEN 100.0 ELSE CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END END AS relative_humidity_2m,
           CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS apparent_temperature,
           CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
           CASE WHEN CASE WHEN isnan(precipitation_probability) THEN NULL ELSE precipitation_probability END < 0.0 THEN 0.0 WHEN CASE WHEN isnan(precipitation_probability) THEN NULL ELSE precipitation_probability END > 100.0 THEN 100.0 ELSE CASE WHEN isnan(precipitation_probability) THEN NULL ELSE precipitation_probability END END AS precipitation_probability,
           CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
           CASE WHEN isnan(pressure_msl) THEN NULL ELSE pressure_msl END AS pressure_msl,
           CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
           CASE WHEN isnan(wind_direction_10m) THEN NULL ELSE wind_direction_10m END AS wind_direction_10m,
           CASE WHEN isnan(wind_direction_80m) THEN NULL ELSE wind_direction_80m END AS wind_direction_80m,
           CASE WHEN isnan(wind_speed_80m) THEN NULL ELSE wind_speed_80m END AS wind_speed_80m,
           latitude, longitude, fetch_time,
           CAST(trunc((epoch(time) - epoch(fetch_time)) / 3600.0) AS BIGINT) AS lead_time
    FROM first_entries
),
kinded AS (
    SELECT *, CASE WHEN lead_time = 0 THEN 'actual' ELSE 'forecast' END AS fact FROM clean_rows
),
facts AS (
    SELECT fact, time, temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, precipitation_probability, rain, pressure_msl, wind_speed_10m, wind_direction_10m, wind_direction_80m, wind_speed_80m, latitude, longitude, fetch_time, lead_time
    FROM kinded
    QUALIFY row_number() OVER (PARTITION BY fact, time, latitude, longitude,
                                            CASE WHEN fact = 'forecast' THEN fetch_time END
                               ORDER BY arrival_time, response_id) = 1
),
fact_actual AS (SELECT * EXCLUDE (fact) FROM facts WHERE fact = 'actual'),
fact_forecast AS (SELECT * EXCLUDE (fact) FROM facts WHERE fact = 'forecast'),
weather AS (SELECT * FROM fact_actual UNION ALL SELECT * FROM fact_forecast),
pairs AS (
    SELECT d.city_id, d.city_name, d.country, f.time, f.latitude, f.longitude, f.fetch_time, f.lead_time,
           a.temperature_2m AS actual_temp, f.temperature_2m AS predicted_temp,
           a.temperature_2m - f.temperature_2m AS error
    FROM fact_forecast f
    JOIN fact_actual a ON a.time = f.time AND a.latitude = f.latitude AND a.longitude = f.longitude
    JOIN dim_cities d ON d.latitude = f.latitude AND d.longitude = f.longitude
    WHERE f.lead_time > 0
),
first_city AS (
    SELECT city_name FROM dim_cities WHERE city_name IS NOT NULL ORDER BY city_id LIMIT 1
)
