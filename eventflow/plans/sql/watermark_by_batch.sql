SELECT make_timestamp(s.batch * 30000000) AS batch_start, s.messages, s.events, s.max_event_time, s.watermark,
       coalesce(l.n, 0) AS late_events
FROM schedule s LEFT JOIN (SELECT batch, count(*) AS n FROM tagged WHERE late GROUP BY batch) l USING (batch)
