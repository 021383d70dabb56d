, ev AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM lines WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY modified_at, file_path, line_number) = 1
)
SELECT 'latest_orders' AS "table", CAST(event_time AS DATE) AS date, count(*) AS "rows"
FROM (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY window_start, order_id ORDER BY event_time DESC) = 1) GROUP BY 2
UNION ALL
SELECT 'customer_value', CAST(window_start AS DATE), count(*)
FROM (SELECT DISTINCT window_start, customer_id FROM ev WHERE event_type IS NOT NULL AND event_type <> 'CANCELLED') GROUP BY 2
UNION ALL
SELECT 'cancelled_orders', CAST(window_start AS DATE), count(*)
FROM (SELECT DISTINCT window_start FROM ev WHERE event_type = 'CANCELLED') GROUP BY 2
