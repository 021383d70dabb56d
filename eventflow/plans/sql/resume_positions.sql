, q AS (SELECT DISTINCT query_name FROM checkpoint_offsets),
p AS (SELECT DISTINCT "partition" FROM checkpoint_offsets UNION SELECT DISTINCT "partition" FROM order_messages),
last AS (SELECT query_name, "partition", max(batch_id) AS last_batch_id,
                arg_max(end_offset, batch_id) AS end_offset
         FROM checkpoint_offsets GROUP BY ALL),
pos AS (
  SELECT q.query_name, p."partition", l.last_batch_id,
         coalesce(l.end_offset, (SELECT min("offset") FROM order_messages m WHERE m."partition" = p."partition")) AS next_offset
  FROM q, p LEFT JOIN last l ON l.query_name = q.query_name AND l."partition" = p."partition"
)
SELECT pos.*, (SELECT count(*) FROM order_messages m WHERE m."partition" = pos."partition" AND m."offset" >= pos.next_offset) AS remaining
FROM pos
