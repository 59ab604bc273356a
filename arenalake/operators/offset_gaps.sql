-- Runs of offsets missing between the lowest and highest offset of each topic partition.
WITH offs AS (SELECT DISTINCT topic, "partition", "offset" FROM buffer_meta),
nxt AS (
  SELECT topic, "partition", "offset",
         LEAD("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
  FROM offs
)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS missing
FROM nxt WHERE next_offset > "offset" + 1
