SELECT time_bucket(INTERVAL 60 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 60 MINUTE, event_time) + INTERVAL 60 MINUTE AS window_end,
       customer_id, sum(price * quantity) AS total_order_value,
       CAST(time_bucket(INTERVAL 60 MINUTE, event_time) AS DATE) AS date
FROM kept WHERE event_type IS NOT NULL AND event_type <> 'CANCELLED' GROUP BY 1, 2, 3
