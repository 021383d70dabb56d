-- Shared prefix: decode log values and archive lines like the Spark codec,
-- then keep the first copy of each (order_id, event_time).
WITH raw AS (
  SELECT 'log' AS src, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", key, value,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v,
         NULL::VARCHAR AS file_path, NULL::INTEGER AS line_number, NULL::TIMESTAMP AS modified_at
  FROM order_messages
  UNION ALL
  SELECT DISTINCT 'archive', NULL, NULL, NULL, NULL, NULL, NULL, line, file_path, line_number,
         timezone('UTC', modified_at)
  FROM archived_event_lines
), obj AS (
  SELECT *, coalesce(CASE WHEN v <> '' AND json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_obj FROM raw
), kinds AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(v, '$.order_id') END AS k_order_id,
    CASE WHEN is_obj THEN json_type(v, '$.customer_id') END AS k_customer_id,
    CASE WHEN is_obj THEN json_type(v, '$.product_id') END AS k_product_id,
    CASE WHEN is_obj THEN json_type(v, '$.event_type') END AS k_event_type,
    CASE WHEN is_obj THEN json_type(v, '$.quantity') END AS k_quantity,
    CASE WHEN is_obj THEN json_type(v, '$.price') END AS k_price,
    CASE WHEN is_obj THEN json_type(v, '$.event_time') END AS k_event_time
  FROM obj
), fields AS (
  SELECT *,
    CASE WHEN k_order_id IS NULL OR k_order_id = 'NULL' THEN NULL WHEN k_order_id = 'VARCHAR'
         THEN json_extract_string(v, '$.order_id') ELSE CAST(json_extract(v, '$.order_id') AS VARCHAR) END AS order_id,
    CASE WHEN k_customer_id IS NULL OR k_customer_id = 'NULL' THEN NULL WHEN k_customer_id = 'VARCHAR'
         THEN json_extract_string(v, '$.customer_id') ELSE CAST(json_extract(v, '$.customer_id') AS VARCHAR) END AS customer_id,
    CASE WHEN k_product_id IS NULL OR k_product_id = 'NULL' THEN NULL WHEN k_product_id = 'VARCHAR'
         THEN json_extract_string(v, '$.product_id') ELSE CAST(json_extract(v, '$.product_id') AS VARCHAR) END AS product_id,
    CASE WHEN k_event_type IS NULL OR k_event_type = 'NULL' THEN NULL WHEN k_event_type = 'VARCHAR'
         THEN json_extract_string(v, '$.event_type') ELSE CAST(json_extract(v, '$.event_type') AS VARCHAR) END AS event_type,
    CASE WHEN k_quantity IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(v, '$.quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(v, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN k_price IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract_string(v, '$.price') AS DOUBLE) END AS price,
    CASE WHEN k_event_time IS NULL OR k_event_time = 'NULL' THEN NULL WHEN k_event_time = 'VARCHAR'
         THEN json_extract_string(v, '$.event_time') ELSE CAST(json_extract(v, '$.event_time') AS VARCHAR) END AS event_time_text
  FROM kinds
), decoded AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(event_time_text, '(Z|[+-]\d{2}:\d{2})$') THEN event_time_text
                                            ELSE event_time_text || '+00:00' END AS TIMESTAMPTZ)) END AS event_time
  FROM fields
), checked AS (
  SELECT *,
    CASE WHEN v IS NULL OR v = '' THEN 'empty_payload'
         WHEN NOT is_obj
           OR (k_quantity IS NOT NULL AND k_quantity <> 'NULL' AND quantity IS NULL)
           OR (k_price IS NOT NULL AND k_price <> 'NULL' AND price IS NULL) THEN 'malformed'
         WHEN coalesce(k_order_id, 'NULL') = 'NULL' OR coalesce(k_customer_id, 'NULL') = 'NULL'
           OR coalesce(k_product_id, 'NULL') = 'NULL' OR coalesce(k_event_type, 'NULL') = 'NULL'
           OR coalesce(k_quantity, 'NULL') = 'NULL' OR coalesce(k_price, 'NULL') = 'NULL'
           OR coalesce(k_event_time, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN event_time IS NULL THEN 'bad_event_time'
         WHEN event_type NOT IN ('CREATED', 'UPDATED', 'CANCELLED') THEN 'unknown_event_type'
    END AS reason
  FROM decoded
), msgs AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, reason,
         order_id, event_time, customer_id, product_id, event_type, quantity, price
  FROM checked WHERE src = 'log'
), lines AS (
  SELECT file_path, line_number, modified_at, v AS line, reason,
         order_id, event_time, customer_id, product_id, event_type, quantity, price
  FROM checked WHERE src = 'archive'
), kept AS (
  SELECT * FROM msgs WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY "timestamp", "partition", "offset") = 1
), kept_w AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
         time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end
  FROM kept
), batches AS (
  SELECT epoch_us("timestamp") // 30000000 AS batch, count(*) AS messages, count(event_time) AS events,
         max(event_time) AS max_event_time
  FROM msgs GROUP BY 1
), schedule AS (
  SELECT *, date_trunc('millisecond', max(max_event_time) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
              - INTERVAL 10 MINUTE AS watermark
  FROM batches
), tagged AS (
  SELECT m.*, s.watermark, coalesce(m.event_time <= s.watermark, false) AS late, s.batch
  FROM msgs m JOIN schedule s ON epoch_us(m."timestamp") // 30000000 = s.batch
  WHERE m.event_time IS NOT NULL
)
