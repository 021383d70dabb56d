SELECT CAST(event_time AS DATE) AS date, customer_id, sum(price * quantity) AS total_value,
       count(DISTINCT window_start) AS windows
FROM kept_w WHERE event_type IS NOT NULL AND event_type <> 'CANCELLED' GROUP BY 1, 2
