SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS late_events, count(DISTINCT order_id) AS late_orders
FROM tagged WHERE late GROUP BY 1, 2
