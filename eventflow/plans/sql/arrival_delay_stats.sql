, d AS (SELECT "timestamp", (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS delay FROM msgs WHERE event_time IS NOT NULL)
SELECT CAST("timestamp" AS DATE) AS date, count(*) AS events, min(delay) AS min_delay_s, avg(delay) AS avg_delay_s,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE delay > 600) AS over_10_min
FROM d GROUP BY 1
