SELECT CAST("timestamp" AS DATE) AS date, reason, count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes
FROM msgs WHERE reason IS NOT NULL GROUP BY ALL
