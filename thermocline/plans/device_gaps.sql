-- Consecutive distinct event times of a device more than 30 minutes apart.
WITH t AS (SELECT DISTINCT chip_id, event_timestamp FROM readings
           WHERE chip_id IS NOT NULL AND event_timestamp IS NOT NULL),
l AS (SELECT chip_id, lag(event_timestamp) OVER (PARTITION BY chip_id ORDER BY event_timestamp) AS gap_start,
             event_timestamp AS gap_end FROM t)
SELECT chip_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
