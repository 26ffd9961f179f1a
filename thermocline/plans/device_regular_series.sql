-- Temperature and pressure per device at whole multiples of 5 minutes, linear between points up to 6 hours apart.
WITH points AS (
    SELECT chip_id, epoch_us(event_timestamp) AS t, avg(temperature[1]) AS temp_c, avg(pressure) AS pressure
    FROM readings
    WHERE chip_id IS NOT NULL AND event_timestamp IS NOT NULL
      AND temperature[1] BETWEEN -50 AND 100 AND temperature[1] <> 0 AND pressure BETWEEN 800 AND 1200
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(t) OVER w AS t0, lag(temp_c) OVER w AS c0, lag(pressure) OVER w AS p0
    FROM points WINDOW w AS (PARTITION BY chip_id ORDER BY t)
), between_points AS (
    SELECT *, unnest(generate_series((t0 // 300000000 + 1) * 300000000, t - 1, 300000000)) AS g
    FROM pairs WHERE t - t0 <= 21600000000
)
SELECT chip_id, make_timestamptz(g) AS at, c0 + (temp_c - c0) * (g - t0) / (t - t0) AS temp_c,
       p0 + (pressure - p0) * (g - t0) / (t - t0) AS pressure
FROM between_points
UNION ALL
SELECT chip_id, make_timestamptz(t), temp_c, pressure FROM points WHERE t % 300000000 = 0
