-- Per snapshot with a stored offset: highest broker offset by then, and distinct records above the stored offset by then.
WITH recs AS (
  SELECT topic, "partition", "offset", MIN("timestamp") AS ts FROM buffer_meta GROUP BY topic, "partition", "offset"
), snaps AS (
  SELECT DISTINCT topic, "partition", taken_at, last_offset FROM checkpoints WHERE last_offset IS NOT NULL
)
SELECT s.topic, s."partition", s.taken_at, s.last_offset,
       (SELECT MAX(r."offset") FROM recs r WHERE r.topic = s.topic AND r."partition" = s."partition" AND r.ts <= s.taken_at) AS high,
       (SELECT COUNT(*) FROM recs r WHERE r.topic = s.topic AND r."partition" = s."partition"
          AND r.ts <= s.taken_at AND r."offset" > s.last_offset) AS lag
FROM snaps s
