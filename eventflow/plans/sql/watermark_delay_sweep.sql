, seen AS (
  SELECT batch, date_trunc('millisecond', max(max_event_time) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS seen
  FROM batches
), ev AS (
  SELECT m.event_time, s.seen FROM msgs m JOIN seen s ON epoch_us(m."timestamp") // 30000000 = s.batch
  WHERE m.event_time IS NOT NULL
), counts AS (
  SELECT count(*) AS events,
         count(*) FILTER (WHERE event_time <= seen - INTERVAL 60 SECOND) AS "60",
         count(*) FILTER (WHERE event_time <= seen - INTERVAL 120 SECOND) AS "120",
         count(*) FILTER (WHERE event_time <= seen - INTERVAL 300 SECOND) AS "300",
         count(*) FILTER (WHERE event_time <= seen - INTERVAL 600 SECOND) AS "600",
         count(*) FILTER (WHERE event_time <= seen - INTERVAL 1200 SECOND) AS "1200",
         count(*) FILTER (WHERE event_time <= seen - INTERVAL 1800 SECOND) AS "1800"
  FROM ev
)
SELECT CAST(delay AS INTEGER) AS delay_s, late_events, CAST(late_events AS DOUBLE) / events AS late_share
FROM counts UNPIVOT (late_events FOR delay IN ("60", "120", "300", "600", "1200", "1800"))
