-- Rows, late rows and most days late per table and landing date.
WITH rows AS (
  SELECT 'log_meta' AS table_name, "timestamp", source_file FROM log_meta
  UNION ALL SELECT 'buffer_meta', "timestamp", source_file FROM buffer_meta
  UNION ALL SELECT 'lib_server_game', "timestamp", source_file FROM lib_server_game
  UNION ALL SELECT 'lib_server_lobby', "timestamp", source_file FROM lib_server_lobby
), dated AS (
  SELECT table_name, CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS landing_date,
         CASE WHEN "timestamp" IS NOT NULL THEN date_diff('day', CAST("timestamp" AS DATE), CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) END AS late_days
  FROM rows
)
SELECT table_name, landing_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late_days > 0) AS late,
       CAST(COALESCE(MAX(late_days) FILTER (WHERE late_days > 0), 0) AS INTEGER) AS max_days_late
FROM dated GROUP BY 1, 2
