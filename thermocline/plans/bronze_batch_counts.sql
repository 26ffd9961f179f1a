-- Rows and offset range per ingest batch.
SELECT ingress_timestamp, count(*) AS rows, min("offset") AS min_offset, max("offset") AS max_offset
FROM bronze GROUP BY ingress_timestamp
