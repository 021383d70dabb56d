, p AS (
  SELECT value, count(*) AS copies, min(("timestamp", "partition", "offset")) AS first
  FROM msgs WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value
)
SELECT CAST(first[1] AS DATE) AS date, count(*) AS payloads, sum(copies) AS messages, sum(copies) - count(*) AS resends,
       max(copies) AS max_copies
FROM p GROUP BY 1
