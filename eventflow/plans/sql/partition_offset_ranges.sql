SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       count(key) AS keyed, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM msgs GROUP BY topic, "partition"
