-- Hours per device and UTC day below, within and above 18 to 23 degrees, temperature being linear between readings.
WITH points AS (
    SELECT chip_id, epoch_us(event_timestamp) AS t, avg(temperature[1]) AS c
    FROM readings
    WHERE chip_id IS NOT NULL AND event_timestamp IS NOT NULL AND temperature[1] BETWEEN -50 AND 100 AND temperature[1] <> 0
    GROUP BY ALL
), pairs AS (
    SELECT chip_id, t AS t1, c AS c1, lag(t) OVER w AS t0, lag(c) OVER w AS c0
    FROM points WINDOW w AS (PARTITION BY chip_id ORDER BY t)
), days AS (
    SELECT *, unnest(range(t0 // 86400000000, (t1 - 1) // 86400000000 + 1)) AS d FROM pairs WHERE t1 - t0 <= 21600000000
), cut AS (
    SELECT *, greatest(t0, d * 86400000000) AS s, least(t1, (d + 1) * 86400000000) AS e FROM days
), parts AS (
    SELECT chip_id, d, (e - s) / 3600000000 AS h,
           c0 + (c1 - c0) * (s - t0) / (t1 - t0) AS a, c0 + (c1 - c0) * (e - t0) / (t1 - t0) AS b
    FROM cut
), shares AS (
    SELECT *, CASE WHEN a = b THEN (a < 18)::int ELSE greatest(0, least(1, (18 - least(a, b)) / abs(b - a))) END AS cold,
           CASE WHEN a = b THEN (a > 23)::int ELSE greatest(0, least(1, (greatest(a, b) - 23) / abs(b - a))) END AS warm
    FROM parts
)
SELECT chip_id, DATE '1970-01-01' + d::int AS day, sum(h) AS known_hours, sum(h * cold) AS cold_hours,
       sum(h * (1 - cold - warm)) AS normal_hours, sum(h * warm) AS warm_hours
FROM shares GROUP BY chip_id, d
