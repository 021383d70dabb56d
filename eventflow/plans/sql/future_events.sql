SELECT "partition", "offset", order_id, event_time, "timestamp", (epoch_us(event_time) - epoch_us("timestamp")) / 1e6 AS ahead_s
FROM msgs WHERE event_time IS NOT NULL AND (epoch_us(event_time) - epoch_us("timestamp")) > 60000000
