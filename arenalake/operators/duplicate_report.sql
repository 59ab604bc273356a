-- Rows, distinct payloads, copies and shared message ids per table and landing date.
SELECT 'buffer_meta' AS table_name, landing_date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS payloads,
         CAST(SUM(n) AS BIGINT) - COUNT(*) AS copies,
         COUNT(*) FILTER (WHERE "msg_id" IS NOT NULL AND k > 1) AS same_message
  FROM (SELECT *, COUNT(*) OVER (PARTITION BY "msg_id") AS k FROM (
          SELECT "etl_id", "msg_id", "checksum", "headers", "key", "offset", "partition", "serialized_key_size", "serialized_value_size", "timestamp", "timestamp_type", "topic", "_is_protocol", COUNT(*) AS n, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing_date FROM buffer_meta GROUP BY ALL))
  GROUP BY landing_date
UNION ALL
SELECT 'etl_meta' AS table_name, landing_date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS payloads,
         CAST(SUM(n) AS BIGINT) - COUNT(*) AS copies,
         COUNT(*) FILTER (WHERE "etl_id" IS NOT NULL AND k > 1) AS same_message
  FROM (SELECT *, COUNT(*) OVER (PARTITION BY "etl_id") AS k FROM (
          SELECT "etl_id", "service", "mode", "timestamp_start", "timestamp_end", COUNT(*) AS n, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing_date FROM etl_meta GROUP BY ALL))
  GROUP BY landing_date
UNION ALL
SELECT 'log_meta' AS table_name, landing_date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS payloads,
         CAST(SUM(n) AS BIGINT) - COUNT(*) AS copies,
         COUNT(*) FILTER (WHERE "msg_id" IS NOT NULL AND k > 1) AS same_message
  FROM (SELECT *, COUNT(*) OVER (PARTITION BY "msg_id") AS k FROM (
          SELECT "etl_id", "msg_id", "level", "timestamp", "name", "log_message", COUNT(*) AS n, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing_date FROM log_meta GROUP BY ALL))
  GROUP BY landing_date
UNION ALL
SELECT 'lib_server_game' AS table_name, landing_date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS payloads,
         CAST(SUM(n) AS BIGINT) - COUNT(*) AS copies,
         COUNT(*) FILTER (WHERE "msg_id" IS NOT NULL AND k > 1) AS same_message
  FROM (SELECT *, COUNT(*) OVER (PARTITION BY "msg_id") AS k FROM (
          SELECT "etl_id", "msg_id", "timestamp", "game_token", "user_token", "action", "enemy_token", "enemy_damage", "enemy_health_prior", "enemy_health_post", COUNT(*) AS n, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing_date FROM lib_server_game GROUP BY ALL))
  GROUP BY landing_date
UNION ALL
SELECT 'lib_server_lobby' AS table_name, landing_date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS payloads,
         CAST(SUM(n) AS BIGINT) - COUNT(*) AS copies,
         COUNT(*) FILTER (WHERE "msg_id" IS NOT NULL AND k > 1) AS same_message
  FROM (SELECT *, COUNT(*) OVER (PARTITION BY "msg_id") AS k FROM (
          SELECT "etl_id", "msg_id", "timestamp", "game_token", "user_token", "superhero_id", "superhero_attack", "superhero_health", COUNT(*) AS n, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing_date FROM lib_server_lobby GROUP BY ALL))
  GROUP BY landing_date
