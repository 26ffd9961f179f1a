-- Exact serials sharing a canonical form (trimmed, ASCII lower case).
WITH per AS (
  SELECT chip_id AS variant,
         translate(regexp_replace(chip_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical,
         count(*) AS rows
  FROM readings WHERE chip_id IS NOT NULL GROUP BY chip_id)
SELECT variant, canonical, rows FROM per
WHERE canonical IN (SELECT canonical FROM per GROUP BY canonical HAVING count(*) > 1)
