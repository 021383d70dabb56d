SELECT window_start, window_end, event_type, count(*) AS events, count(DISTINCT order_id) AS orders
FROM kept_w GROUP BY window_start, window_end, event_type
