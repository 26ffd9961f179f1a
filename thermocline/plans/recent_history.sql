-- The latest 1,000 readings in the six hours up to 2026-03-08 12:00 UTC.
SELECT * FROM readings
WHERE event_timestamp > TIMESTAMPTZ '2026-03-08 06:00:00+00' AND event_timestamp <= TIMESTAMPTZ '2026-03-08 12:00:00+00'
ORDER BY event_timestamp DESC, chip_id ASC NULLS LAST, temperature[1] NULLS FIRST, pressure NULLS FIRST,
         altitude NULLS FIRST, temperature[2] NULLS FIRST
LIMIT 1000
