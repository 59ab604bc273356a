-- Loader runs with missing, unfinished, conflicting or backwards metadata.
WITH runs AS (
  SELECT DISTINCT etl_id, service, mode, timestamp_start, timestamp_end FROM etl_meta
), used AS (
  SELECT etl_id FROM log_meta UNION SELECT etl_id FROM buffer_meta
  UNION SELECT etl_id FROM lib_server_game UNION SELECT etl_id FROM lib_server_lobby
), per AS (
  SELECT etl_id, COUNT(*) AS payloads, COUNT(*) FILTER (WHERE timestamp_end IS NULL) AS open_rows,
         COUNT(*) FILTER (WHERE timestamp_end < timestamp_start) AS backwards
  FROM runs GROUP BY etl_id
)
SELECT etl_id, 'no_meta' AS problem FROM used
WHERE etl_id IS NOT NULL AND etl_id NOT IN (SELECT etl_id FROM runs WHERE etl_id IS NOT NULL)
UNION ALL SELECT etl_id, 'no_end' FROM per WHERE open_rows = payloads
UNION ALL SELECT etl_id, 'end_before_start' FROM per WHERE backwards > 0
UNION ALL SELECT etl_id, 'conflicting_rows' FROM per WHERE payloads > 2 OR (payloads = 2 AND open_rows <> 1)
