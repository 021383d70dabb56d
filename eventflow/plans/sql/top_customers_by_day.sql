, daily AS (
  SELECT CAST(event_time AS DATE) AS date, customer_id, sum(price * quantity) AS total_value
  FROM kept WHERE event_type IS NOT NULL AND event_type <> 'CANCELLED' GROUP BY 1, 2
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY total_value DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_value
FROM daily WHERE customer_id IS NOT NULL AND total_value IS NOT NULL
QUALIFY rank <= 10
