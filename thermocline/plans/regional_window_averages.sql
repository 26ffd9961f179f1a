-- Per-country readings, devices and means per 5-minute window.
WITH w AS (SELECT *, (epoch_us(event_timestamp) // 300000000) * 300000000 AS s FROM readings
           WHERE event_timestamp IS NOT NULL)
SELECT country, make_timestamp(s) AS start, make_timestamp(s + 300000000) AS "end",
       count(*) AS readings, count(DISTINCT chip_id) AS devices,
       avg(temperature[1]) AS avg_c, avg(pressure) AS avg_pressure
FROM w GROUP BY country, s
