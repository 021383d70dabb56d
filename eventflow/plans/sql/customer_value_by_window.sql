SELECT window_start, window_end, customer_id, sum(price * quantity) AS total_order_value, CAST(window_start AS DATE) AS date
FROM kept_w WHERE event_type IS NOT NULL AND event_type <> 'CANCELLED' GROUP BY window_start, window_end, customer_id
