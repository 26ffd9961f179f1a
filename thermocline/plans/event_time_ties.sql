-- (device, event time) groups whose rows are not all equal.
WITH d AS (SELECT chip_id, event_timestamp, count(*) AS n FROM readings
           WHERE chip_id IS NOT NULL AND event_timestamp IS NOT NULL
           GROUP BY event_timestamp, chip_id, altitude, pressure, temperature, ip, hostname, city, region, country, loc, org, postal, timezone)
SELECT chip_id, event_timestamp, sum(n) AS rows, count(*) AS distinct_rows
FROM d GROUP BY chip_id, event_timestamp HAVING count(*) > 1
