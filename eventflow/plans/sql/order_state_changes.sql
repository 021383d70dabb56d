, cur AS (SELECT * FROM kept WHERE order_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC) = 1)
SELECT c.order_id, CASE WHEN s.order_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.event_type AS old_event_type, timezone('UTC', s.event_time) AS old_event_time,
       c.event_type AS new_event_type, c.event_time AS new_event_time
FROM cur c LEFT JOIN order_state s ON s.order_id = c.order_id
WHERE s.order_id IS NULL OR c.event_time > timezone('UTC', s.event_time)
