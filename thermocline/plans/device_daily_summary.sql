-- Per device and UTC day: readings, flags, Celsius range and mean.
WITH a AS ({anomaly_flags}), r AS (
  SELECT a.*, CAST(timezone('UTC', event_timestamp) AS DATE) AS day,
         CASE WHEN NOT isnan(temperature[1]) THEN temperature[1] END AS c
  FROM a WHERE chip_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT chip_id, day, count(*) AS readings, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       min(c) AS min_c, max(c) AS max_c, avg(c) AS avg_c
FROM r GROUP BY chip_id, day
