-- Per topic: partitions with state at the previous snapshot time, those whose state differs at the latest.
WITH times AS (
  SELECT MAX(taken_at) AS after_t,
         (SELECT MAX(taken_at) FROM checkpoints WHERE taken_at < (SELECT MAX(taken_at) FROM checkpoints)) AS before_t
  FROM checkpoints
), b AS (
  SELECT topic, "partition", arg_max(last_offset, taken_at) AS old
  FROM checkpoints, times WHERE taken_at <= before_t GROUP BY topic, "partition"
), a AS (
  SELECT topic, "partition", arg_max(last_offset, taken_at) AS new
  FROM checkpoints, times WHERE taken_at <= after_t GROUP BY topic, "partition"
)
SELECT b.topic, CAST(COUNT(*) AS INTEGER) AS compared,
       CAST(SUM(CASE WHEN b.old IS DISTINCT FROM a.new THEN 1 ELSE 0 END) AS INTEGER) AS changed,
       SUM(CASE WHEN b.old IS DISTINCT FROM a.new THEN 1 ELSE 0 END) > 0 AS progressed
FROM b LEFT JOIN a ON a.topic = b.topic AND a."partition" = b."partition"
GROUP BY b.topic
