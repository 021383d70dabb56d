, per_order AS (
  SELECT order_id, min(event_time) AS first_event, min(event_time) FILTER (WHERE event_type = 'CANCELLED') AS first_cancel
  FROM kept WHERE order_id IS NOT NULL GROUP BY order_id
), lat AS (
  SELECT first_cancel, (epoch_us(first_cancel) - epoch_us(first_event)) / 1e6 AS latency FROM per_order
  WHERE first_cancel IS NOT NULL
)
SELECT CAST(first_cancel AS DATE) AS date, count(*) AS cancelled_orders, min(latency) AS min_latency_s,
       avg(latency) AS avg_latency_s, max(latency) AS max_latency_s
FROM lat GROUP BY 1
