, valued AS (
  SELECT order_id, event_time, window_start, window_end, customer_id,
         CASE WHEN event_type = 'CANCELLED' THEN 0 ELSE price * quantity END AS value
  FROM kept_w WHERE order_id IS NOT NULL AND event_type IS NOT NULL
), set_by AS (
  SELECT *, lag(value) OVER o AS former_value, lag(customer_id) OVER o AS former_customer
  FROM valued WHERE value IS NOT NULL WINDOW o AS (PARTITION BY order_id ORDER BY event_time)
), entries AS (
  SELECT window_start, window_end, customer_id, value AS added, 0 AS taken FROM set_by
  UNION ALL
  SELECT window_start, window_end, former_customer, 0, former_value FROM set_by WHERE former_value IS NOT NULL
)
SELECT window_start, window_end, customer_id, sum(added)::DOUBLE AS value_added, sum(taken)::DOUBLE AS value_taken_back,
       window_start::DATE AS date
FROM entries GROUP BY ALL
