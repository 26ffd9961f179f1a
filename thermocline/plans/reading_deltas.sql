-- Previous values and plain differences per device, nothing filled.
WITH f AS (SELECT *, temperature[1] AS temp_c, temperature[2] AS temp_f FROM readings)
SELECT chip_id, event_timestamp, temp_c,
       lag(temp_c) OVER w AS prev_temp_c, temp_c - lag(temp_c) OVER w AS temp_change_rate,
       pressure, lag(pressure) OVER w AS prev_pressure, pressure - lag(pressure) OVER w AS pressure_change_rate
FROM f
WINDOW w AS (PARTITION BY chip_id
             ORDER BY event_timestamp NULLS FIRST, temp_c NULLS FIRST, pressure NULLS FIRST,
                      altitude NULLS FIRST, temp_f NULLS FIRST)
