-- Per broker topic: partitions, those without state, target, readiness, progress and whether ingest may start.
WITH parts AS (
  SELECT topic, CAST(COUNT(DISTINCT "partition") AS INTEGER) AS partitions FROM buffer_meta GROUP BY topic
), missing AS (
  SELECT DISTINCT b.topic, b."partition"
  FROM buffer_meta b
  WHERE NOT EXISTS (
    SELECT 1 FROM checkpoints c
    WHERE c.topic = b.topic AND c."partition" = b."partition" AND c.last_offset IS NOT NULL)
), nmiss AS (SELECT topic, CAST(COUNT(*) AS INTEGER) AS n FROM missing GROUP BY topic
), ready AS (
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
), moved AS (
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
)
SELECT p.topic, p.partitions, COALESCE(m.n, 0) AS without_state, r.target, COALESCE(r.ready, false) AS ready,
       COALESCE(v.progressed, false) AS progressed, COALESCE(m.n, 0) = 0 AND COALESCE(r.ready, false) AS may_start
FROM parts p LEFT JOIN nmiss m ON m.topic = p.topic LEFT JOIN ready r ON r.topic = p.topic
LEFT JOIN moved v ON v.topic = p.topic
