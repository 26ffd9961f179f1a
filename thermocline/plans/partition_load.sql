-- Per partition: volume, keyed volume, distinct keys and the hottest key's share.
WITH k AS (SELECT "partition", key, count(*) AS n FROM messages GROUP BY "partition", key),
top AS (SELECT "partition", key, n, row_number() OVER (PARTITION BY "partition" ORDER BY n DESC, key) AS r
        FROM k WHERE key IS NOT NULL)
SELECT k."partition", sum(k.n) AS rows, coalesce(sum(k.n) FILTER (WHERE k.key IS NOT NULL), 0) AS keyed,
       count(k.key) AS distinct_keys, any_value(t.key) AS top_key,
       coalesce(any_value(t.n) / sum(k.n), 0) AS top_share
FROM k LEFT JOIN top t ON t."partition" = k."partition" AND t.r = 1
GROUP BY k."partition"
