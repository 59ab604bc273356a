-- Per topic: partitions with a latest stored offset, and the lowest of them plus 1000.
WITH latest AS (
  SELECT topic, "partition", arg_max(last_offset, taken_at) AS last_offset
  FROM checkpoints WHERE last_offset IS NOT NULL GROUP BY topic, "partition"
)
SELECT topic, CAST(COUNT(*) AS INTEGER) AS partitions, CAST(MIN(last_offset) + 1000 AS BIGINT) AS target
FROM latest GROUP BY topic
