SELECT window_start, window_end, count(*) AS events, count(*) FILTER (WHERE event_type = 'CANCELLED') AS cancelled,
       CAST(count(*) FILTER (WHERE event_type = 'CANCELLED') AS DOUBLE) / count(*) AS ratio
FROM kept_w GROUP BY window_start, window_end
