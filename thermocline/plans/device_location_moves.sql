-- Readings whose coordinates differ from those before them in their device's series, with the distance moved.
WITH places AS (
    SELECT DISTINCT chip_id, event_timestamp, trim(split_part(loc, ',', 1))::double AS lat, trim(split_part(loc, ',', 2))::double AS lon
    FROM readings
    WHERE chip_id IS NOT NULL AND event_timestamp IS NOT NULL
      AND regexp_full_match(loc, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *, *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
), series AS (
    SELECT *, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon
    FROM places WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    WINDOW w AS (PARTITION BY chip_id ORDER BY event_timestamp, lat, lon)
)
SELECT chip_id, event_timestamp AS moved_at, from_lat, from_lon, lat AS to_lat, lon AS to_lon,
       6371 * 2 * asin(sqrt(pow(sin(radians(lat - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lon - from_lon) / 2), 2))) AS distance_km
FROM series WHERE lat <> from_lat OR lon <> from_lon
