-- Per topic with a target: broker partitions, those whose highest offset reaches it, and readiness.
WITH latest AS (
  SELECT topic, "partition", arg_max(last_offset, taken_at) AS last_offset
  FROM checkpoints WHERE last_offset IS NOT NULL GROUP BY topic, "partition"
), target AS (
  SELECT topic, CAST(MIN(last_offset) + 1000 AS BIGINT) AS target FROM latest GROUP BY topic
), high AS (
  SELECT topic, "partition", MAX("offset") AS high FROM buffer_meta GROUP BY topic, "partition"
)
SELECT h.topic, t.target, CAST(COUNT(*) AS INTEGER) AS partitions,
       CAST(SUM(CASE WHEN h.high >= t.target THEN 1 ELSE 0 END) AS INTEGER) AS partitions_ready,
       bool_and(h.high >= t.target) AS ready
FROM high h JOIN target t ON t.topic = h.topic
GROUP BY h.topic, t.target
