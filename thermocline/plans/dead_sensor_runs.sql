-- Runs of three or more consecutive exact-zero Celsius readings per device.
WITH f AS (
  SELECT *, temperature[1] AS temp_c, temperature[2] AS temp_f,
         coalesce(temperature[1] = 0, false) AS z
  FROM readings WHERE chip_id IS NOT NULL AND event_timestamp IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS rn,
         row_number() OVER (PARTITION BY chip_id, z ORDER BY event_timestamp NULLS FIRST, temp_c NULLS FIRST,
                            pressure NULLS FIRST, altitude NULLS FIRST, temp_f NULLS FIRST) AS zn
  FROM f
  WINDOW w AS (PARTITION BY chip_id ORDER BY event_timestamp NULLS FIRST, temp_c NULLS FIRST,
               pressure NULLS FIRST, altitude NULLS FIRST, temp_f NULLS FIRST)
)
SELECT chip_id, min(event_timestamp) AS run_start, max(event_timestamp) AS run_end, count(*) AS readings,
       count(*) FILTER (WHERE pressure = 0) AS zero_pressure
FROM o WHERE z GROUP BY chip_id, rn - zn HAVING count(*) >= 3
