SELECT "partition", "offset", order_id, event_time, "timestamp", watermark FROM tagged WHERE late
