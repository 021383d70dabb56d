SELECT order_id, event_time, event_type,
       row_number() OVER w AS seq, lag(event_type) OVER w AS previous_event_type,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS gap_s
FROM kept WHERE order_id IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY event_time)
