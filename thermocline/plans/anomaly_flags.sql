-- Every reading with its anomaly columns: per-device lag over the series
-- order, then NULL/NaN filled with 0, then the strict rules.
WITH f AS (
  SELECT *, temperature[1] AS temp_c, temperature[2] AS temp_f FROM readings
), l AS (
  SELECT *,
         lag(temp_c) OVER w AS p_t,
         lag(pressure) OVER w AS p_p
  FROM f
  WINDOW w AS (PARTITION BY chip_id
               ORDER BY event_timestamp NULLS FIRST, temp_c NULLS FIRST, pressure NULLS FIRST,
                        altitude NULLS FIRST, temp_f NULLS FIRST, ip NULLS FIRST, hostname NULLS FIRST,
                        city NULLS FIRST, region NULLS FIRST, country NULLS FIRST, loc NULLS FIRST,
                        org NULLS FIRST, postal NULLS FIRST, timezone NULLS FIRST)
), z AS (
  SELECT event_timestamp, chip_id,
         coalesce(CASE WHEN isnan(altitude) THEN 0 ELSE altitude END, 0) AS altitude,
         coalesce(CASE WHEN isnan(pressure) THEN 0 ELSE pressure END, 0) AS pressure,
         temperature, ip, hostname, city, region, country, loc, org, postal, timezone,
         coalesce(CASE WHEN isnan(temp_c) THEN 0 ELSE temp_c END, 0) AS temp_c,
         coalesce(CASE WHEN isnan(temp_f) THEN 0 ELSE temp_f END, 0) AS temp_f,
         coalesce(CASE WHEN isnan(p_t) THEN 0 ELSE p_t END, 0) AS prev_temp_c,
         coalesce(CASE WHEN isnan(temp_c - p_t) THEN 0 ELSE temp_c - p_t END, 0) AS temp_change_rate,
         coalesce(CASE WHEN isnan(pressure - p_p) THEN 0 ELSE pressure - p_p END, 0) AS pressure_change_rate
  FROM l
)
SELECT *,
       abs(temp_change_rate) > 3 OR abs(pressure_change_rate) > 15
       OR temp_c < 18 OR temp_c > 23 OR pressure < 1005 OR pressure > 1018
       OR temp_c < -50 OR temp_c > 100 OR pressure < 800 OR pressure > 1200
       OR temp_c = 0 OR pressure = 0 OR temp_c < 0 OR pressure < 0 AS is_anomaly
FROM z
