SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes,
       count(DISTINCT "partition") AS partitions
FROM msgs GROUP BY 1
