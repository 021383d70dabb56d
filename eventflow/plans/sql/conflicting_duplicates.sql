, timed AS (SELECT * FROM msgs WHERE event_time IS NOT NULL),
versions AS (
  SELECT order_id, event_time, count(*) AS versions,
         bool_or(event_type IS NOT DISTINCT FROM 'CANCELLED') AS any_cancel
  FROM (SELECT DISTINCT order_id, event_time, customer_id, product_id, event_type, quantity, price FROM timed)
  GROUP BY ALL
), first AS (
  SELECT order_id, event_time, event_type AS kept_event_type FROM timed
  QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT v.order_id, v.event_time, v.versions, f.kept_event_type,
       v.any_cancel AND (f.kept_event_type IS DISTINCT FROM 'CANCELLED') AS lost_cancellation
FROM versions v JOIN first f ON v.order_id IS NOT DISTINCT FROM f.order_id AND v.event_time = f.event_time
WHERE v.versions >= 2
