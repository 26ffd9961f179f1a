-- Maximal runs of offsets that the landed table or the topic holds.
WITH records AS (
    SELECT topic, partition, "offset" FROM bronze UNION SELECT topic, partition, "offset" FROM messages
), runs AS (
    SELECT *, "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run FROM records
)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset
FROM runs GROUP BY topic, partition, run
