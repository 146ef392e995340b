-- frost_warnings: final SELECT over the common table expressions of archive_facts.sql.
SELECT lead_day, hits, misses, false_alarms, correct_negatives,
       hits / nullif(hits + misses, 0) AS hit_rate, false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM (SELECT lead_time // 24 AS lead_day,
             count(*) FILTER (predicted_temp < 0 AND actual_temp < 0) AS hits,
             count(*) FILTER (predicted_temp >= 0 AND actual_temp < 0) AS misses,
             count(*) FILTER (predicted_temp < 0 AND actual_temp >= 0) AS false_alarms,
             count(*) FILTER (predicted_temp >= 0 AND actual_temp >= 0) AS correct_negatives
      FROM pairs WHERE error IS NOT NULL GROUP BY 1)
