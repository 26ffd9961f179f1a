-- Rows each rule flags over the filled anomaly columns, plus any rule.
WITH a AS ({anomaly_flags}), r AS (
  SELECT abs(temp_change_rate) > 3 AS temp_jump, abs(pressure_change_rate) > 15 AS pressure_jump,
         temp_c < 18 OR temp_c > 23 AS temp_out_of_band, pressure < 1005 OR pressure > 1018 AS pressure_out_of_band,
         temp_c < -50 OR temp_c > 100 AS temp_impossible, pressure < 800 OR pressure > 1200 AS pressure_impossible,
         temp_c = 0 OR pressure = 0 AS dead_sensor, temp_c < 0 OR pressure < 0 AS negative_value, is_anomaly
  FROM a)
SELECT 'temp_jump' AS rule, count(*) FILTER (WHERE temp_jump) AS n FROM r
UNION ALL SELECT 'pressure_jump', count(*) FILTER (WHERE pressure_jump) FROM r
UNION ALL SELECT 'temp_out_of_band', count(*) FILTER (WHERE temp_out_of_band) FROM r
UNION ALL SELECT 'pressure_out_of_band', count(*) FILTER (WHERE pressure_out_of_band) FROM r
UNION ALL SELECT 'temp_impossible', count(*) FILTER (WHERE temp_impossible) FROM r
UNION ALL SELECT 'pressure_impossible', count(*) FILTER (WHERE pressure_impossible) FROM r
UNION ALL SELECT 'dead_sensor', count(*) FILTER (WHERE dead_sensor) FROM r
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE negative_value) FROM r
UNION ALL SELECT 'any', count(*) FILTER (WHERE is_anomaly) FROM r
