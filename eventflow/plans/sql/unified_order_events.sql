, valid AS (
  SELECT 'archive' AS source, modified_at AS arrived, file_path, NULL::INTEGER AS "partition", CAST(line_number AS BIGINT) AS position,
         order_id, event_time, customer_id, product_id, event_type, quantity, price FROM lines WHERE reason IS NULL
  UNION ALL
  SELECT 'log', "timestamp", NULL, "partition", "offset",
         order_id, event_time, customer_id, product_id, event_type, quantity, price FROM msgs WHERE reason IS NULL
)
SELECT order_id, event_time, customer_id, product_id, event_type, quantity, price, source,
       count(*) OVER (PARTITION BY order_id, event_time) AS copies, CAST(event_time AS DATE) AS date
FROM valid
QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY source, arrived, file_path, "partition", position) = 1
