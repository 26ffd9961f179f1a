-- Values held by two or more topic records.
SELECT min({'p': "partition", 'o': "offset"}).p AS "partition", min({'p': "partition", 'o': "offset"}).o AS first_offset,
       count(*) AS copies, count(DISTINCT "partition") AS partitions,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_seconds
FROM messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
