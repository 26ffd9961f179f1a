-- Readings, devices and flagged share per 5-minute window.
WITH a AS ({anomaly_flags}),
w AS (SELECT *, (epoch_us(event_timestamp) // 300000000) * 300000000 AS s FROM a WHERE event_timestamp IS NOT NULL)
SELECT make_timestamp(s) AS start, make_timestamp(s + 300000000) AS "end", count(*) AS readings,
       count(DISTINCT chip_id) AS devices, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate
FROM w GROUP BY s
