-- Fleet-wide means per epoch-aligned 5-minute window.
WITH w AS (SELECT *, (epoch_us(event_timestamp) // 300000000) * 300000000 AS s FROM readings
           WHERE event_timestamp IS NOT NULL)
SELECT make_timestamp(s) AS start, make_timestamp(s + 300000000) AS "end",
       avg(temperature[1]) AS avg_c, avg(temperature[2]) AS avg_f,
       avg(altitude) AS avg_altitude, avg(pressure) AS avg_pressure
FROM w GROUP BY s
