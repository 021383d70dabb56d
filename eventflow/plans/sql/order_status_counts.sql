, cur AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC) = 1)
SELECT CAST(event_time AS DATE) AS date, event_type, count(*) AS orders FROM cur GROUP BY 1, 2
