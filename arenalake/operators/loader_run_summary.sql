-- Per loader run: rows per landed table, files, landing dates, metadata and duration.
WITH rows AS (
  SELECT 'log' AS t, etl_id, source_file FROM log_meta
  UNION ALL SELECT 'buffer', etl_id, source_file FROM buffer_meta
  UNION ALL SELECT 'game', etl_id, source_file FROM lib_server_game
  UNION ALL SELECT 'lobby', etl_id, source_file FROM lib_server_lobby
), per AS (
  SELECT etl_id,
         COUNT(*) FILTER (WHERE t = 'log') AS rows_log, COUNT(*) FILTER (WHERE t = 'buffer') AS rows_buffer,
         COUNT(*) FILTER (WHERE t = 'game') AS rows_game, COUNT(*) FILTER (WHERE t = 'lobby') AS rows_lobby,
         COUNT(DISTINCT source_file) AS files, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS first_landing, MAX(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS last_landing
  FROM rows WHERE etl_id IS NOT NULL GROUP BY etl_id
), meta AS (
  SELECT etl_id, MIN(service) AS service, MIN(lower(trim(mode))) AS mode,
         MIN(timestamp_start) AS started, MAX(timestamp_end) AS ended
  FROM (SELECT DISTINCT etl_id, service, mode, timestamp_start, timestamp_end FROM etl_meta) GROUP BY etl_id
)
SELECT p.etl_id, p.rows_log, p.rows_buffer, p.rows_game, p.rows_lobby, p.files, p.first_landing, p.last_landing,
       m.service, m.mode, m.started, m.ended,
       CAST(floor(date_diff('microsecond', m.started, m.ended) / 1000000) AS BIGINT) AS duration_seconds,
       m.etl_id IS NOT NULL AS in_meta
FROM per p LEFT JOIN meta m ON m.etl_id = p.etl_id
