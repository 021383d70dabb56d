SELECT 'order_messages' AS "table", count(*) AS "rows" FROM order_messages
UNION ALL SELECT 'archived_event_lines', count(*) FROM archived_event_lines
UNION ALL SELECT 'order_state', count(*) FROM order_state
UNION ALL SELECT 'checkpoint_offsets', count(*) FROM checkpoint_offsets
