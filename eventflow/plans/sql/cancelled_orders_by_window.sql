SELECT window_start, window_end, count(*) AS cancelled_count, CAST(window_start AS DATE) AS date
FROM kept_w WHERE event_type = 'CANCELLED' GROUP BY window_start, window_end
