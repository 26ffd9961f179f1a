-- Ten devices with the most flagged readings.
WITH a AS ({anomaly_flags}), per AS (
  SELECT chip_id, count(*) FILTER (WHERE is_anomaly) AS anomalies, count(*) AS readings
  FROM a WHERE chip_id IS NOT NULL GROUP BY chip_id)
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, chip_id) AS INTEGER) AS rank,
       chip_id, anomalies, readings, anomalies / readings AS share
FROM per ORDER BY anomalies DESC, chip_id LIMIT 10
