-- Messages on two or more distinct broker records, with their first and last broker time.
WITH recs AS (
  SELECT msg_id, topic, "partition", "offset", MIN("timestamp") AS lo, MAX("timestamp") AS hi
  FROM buffer_meta WHERE msg_id IS NOT NULL GROUP BY msg_id, topic, "partition", "offset"
)
SELECT msg_id, COUNT(*) AS records, MIN(lo) AS first_timestamp, MAX(hi) AS last_timestamp,
       CAST(floor(date_diff('microsecond', MIN(lo), MAX(hi)) / 1000000) AS BIGINT) AS spread_seconds
FROM recs GROUP BY msg_id HAVING COUNT(*) >= 2
