-- Rows landed after their event day, per table, event date and days late.
WITH rows AS (
  SELECT 'log_meta' AS table_name, "timestamp", source_file FROM log_meta
  UNION ALL SELECT 'buffer_meta', "timestamp", source_file FROM buffer_meta
  UNION ALL SELECT 'lib_server_game', "timestamp", source_file FROM lib_server_game
  UNION ALL SELECT 'lib_server_lobby', "timestamp", source_file FROM lib_server_lobby
), dated AS (
  SELECT table_name, CAST("timestamp" AS DATE) AS event_date,
         CAST(date_diff('day', CAST("timestamp" AS DATE), CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS INTEGER) AS days_late
  FROM rows WHERE "timestamp" IS NOT NULL
)
SELECT table_name, event_date, days_late, COUNT(*) AS rows FROM dated WHERE days_late >= 1 GROUP BY 1, 2, 3
