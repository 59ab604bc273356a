-- Distinct broker records whose msg_id is null or was never logged.
WITH recs AS (
  SELECT topic, "partition", "offset", MIN(msg_id) AS msg_id, MIN("timestamp") AS "timestamp"
  FROM buffer_meta GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", "offset", msg_id, "timestamp" FROM recs r
WHERE r.msg_id IS NULL OR NOT EXISTS (SELECT 1 FROM log_meta l WHERE l.msg_id = r.msg_id)
