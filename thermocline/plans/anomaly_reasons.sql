-- Flagged readings with the names of the rules that fired, in rule order.
WITH a AS ({anomaly_flags})
SELECT chip_id, event_timestamp, temp_c, pressure, temp_change_rate, pressure_change_rate,
       list_filter([
         CASE WHEN abs(temp_change_rate) > 3 THEN 'temp_jump' END,
         CASE WHEN abs(pressure_change_rate) > 15 THEN 'pressure_jump' END,
         CASE WHEN temp_c < 18 OR temp_c > 23 THEN 'temp_out_of_band' END,
         CASE WHEN pressure < 1005 OR pressure > 1018 THEN 'pressure_out_of_band' END,
         CASE WHEN temp_c < -50 OR temp_c > 100 THEN 'temp_impossible' END,
         CASE WHEN pressure < 800 OR pressure > 1200 THEN 'pressure_impossible' END,
         CASE WHEN temp_c = 0 OR pressure = 0 THEN 'dead_sensor' END,
         CASE WHEN temp_c < 0 OR pressure < 0 THEN 'negative_value' END], lambda x: x IS NOT NULL) AS reasons
FROM a WHERE is_anomaly
