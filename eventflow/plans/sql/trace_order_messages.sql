SELECT topic, "partition", "offset", order_id, event_type FROM msgs
