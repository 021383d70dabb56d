SELECT event_type, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM msgs WHERE event_type IS NOT NULL AND event_type NOT IN ('CREATED', 'UPDATED', 'CANCELLED') GROUP BY 1
