, per_day AS (
  SELECT CAST("timestamp" AS DATE) AS date, count(*) AS messages,
         count(*) - count(order_id) AS order_id, count(*) - count(customer_id) AS customer_id,
         count(*) - count(product_id) AS product_id, count(*) - count(event_type) AS event_type,
         count(*) - count(quantity) AS quantity, count(*) - count(price) AS price,
         count(*) - count(event_time) AS event_time
  FROM msgs GROUP BY 1
)
SELECT date, field, null_count, messages FROM per_day
UNPIVOT (null_count FOR field IN (order_id, customer_id, product_id, event_type, quantity, price, event_time))
