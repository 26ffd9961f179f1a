-- Rows per UTC event date (NULL date for rows without an event time).
SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date, count(*) AS rows FROM readings GROUP BY 1
