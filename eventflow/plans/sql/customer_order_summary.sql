SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'CANCELLED') AS cancellations,
       sum(price * quantity) FILTER (WHERE event_type IS NOT NULL AND event_type <> 'CANCELLED') AS total_value
FROM kept GROUP BY customer_id
