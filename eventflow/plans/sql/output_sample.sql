SELECT window_start, window_end, order_id, event_time, customer_id, product_id, event_type, quantity, price,
       CAST(event_time AS DATE) AS date
FROM kept_w QUALIFY row_number() OVER (PARTITION BY window_start, order_id ORDER BY event_time DESC) = 1
ORDER BY window_start, order_id NULLS FIRST LIMIT 5
