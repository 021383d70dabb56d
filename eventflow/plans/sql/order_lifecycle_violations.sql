, s AS (
  SELECT order_id, event_time, event_type, lag(event_type) OVER w AS previous_event_type, row_number() OVER w AS seq,
         count(*) FILTER (event_type = 'CANCELLED') OVER w AS cancellations
  FROM kept WHERE order_id IS NOT NULL WINDOW w AS (PARTITION BY order_id ORDER BY event_time)
), v AS (
  SELECT *, CASE WHEN cancellations > 0 AND event_type IS DISTINCT FROM 'CANCELLED' THEN 'after_cancel'
                 WHEN event_type = 'CREATED' AND seq > 1 THEN 'created_again' END AS violation
  FROM s
)
SELECT order_id, event_time, event_type, previous_event_type, seq, violation FROM v WHERE violation IS NOT NULL
