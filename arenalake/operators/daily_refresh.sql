-- Rows written per table and partition date by a full refresh.
SELECT 'buffer_meta' AS table_name, year, month, day, COUNT(*) AS rows FROM (
  WITH g AS (
    SELECT "etl_id", "msg_id", "checksum", "headers", "key", "offset", "partition", "serialized_key_size", "serialized_value_size", "timestamp", "timestamp_type", "topic", "_is_protocol", COUNT(*) AS distinct_count, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing
    FROM buffer_meta GROUP BY "etl_id", "msg_id", "checksum", "headers", "key", "offset", "partition", "serialized_key_size", "serialized_value_size", "timestamp", "timestamp_type", "topic", "_is_protocol"
  )
  SELECT "etl_id", "msg_id", "checksum", "headers", "key", "offset", "partition", "serialized_key_size", "serialized_value_size", "timestamp", "timestamp_type", "topic", "_is_protocol", distinct_count, CAST(year(landing) AS INTEGER) AS year,
         CAST(month(landing) AS INTEGER) AS month, CAST(day(landing) AS INTEGER) AS day
  FROM g
) GROUP BY year, month, day
UNION ALL
SELECT 'etl_meta' AS table_name, year, month, day, COUNT(*) AS rows FROM (
  WITH g AS (
    SELECT "etl_id", "service", "mode", "timestamp_start", "timestamp_end", COUNT(*) AS distinct_count, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing
    FROM etl_meta GROUP BY "etl_id", "service", "mode", "timestamp_start", "timestamp_end"
  )
  SELECT "etl_id", "service", "mode", "timestamp_start", "timestamp_end", distinct_count, CAST(year(landing) AS INTEGER) AS year,
         CAST(month(landing) AS INTEGER) AS month, CAST(day(landing) AS INTEGER) AS day
  FROM g
) GROUP BY year, month, day
UNION ALL
SELECT 'log_meta' AS table_name, year, month, day, COUNT(*) AS rows FROM (
  WITH g AS (
    SELECT "etl_id", "msg_id", "level", "timestamp", "name", "log_message", COUNT(*) AS distinct_count, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing
    FROM log_meta GROUP BY "etl_id", "msg_id", "level", "timestamp", "name", "log_message"
  )
  SELECT "etl_id", "msg_id", "level", "timestamp", "name", "log_message", distinct_count, CAST(year(landing) AS INTEGER) AS year,
         CAST(month(landing) AS INTEGER) AS month, CAST(day(landing) AS INTEGER) AS day
  FROM g
) GROUP BY year, month, day
UNION ALL
SELECT 'lib_server_game' AS table_name, year, month, day, COUNT(*) AS rows FROM (
  WITH g AS (
    SELECT "etl_id", "msg_id", "timestamp", "game_token", "user_token", "action", "enemy_token", "enemy_damage", "enemy_health_prior", "enemy_health_post", COUNT(*) AS distinct_count, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing
    FROM lib_server_game GROUP BY "etl_id", "msg_id", "timestamp", "game_token", "user_token", "action", "enemy_token", "enemy_damage", "enemy_health_prior", "enemy_health_post"
  )
  SELECT "etl_id", "msg_id", "timestamp", "game_token", "user_token", "action", "enemy_token", "enemy_damage", "enemy_health_prior", "enemy_health_post", distinct_count, CAST(year(landing) AS INTEGER) AS year,
         CAST(month(landing) AS INTEGER) AS month, CAST(day(landing) AS INTEGER) AS day
  FROM g
) GROUP BY year, month, day
UNION ALL
SELECT 'lib_server_lobby' AS table_name, year, month, day, COUNT(*) AS rows FROM (
  WITH g AS (
    SELECT "etl_id", "msg_id", "game_token", "user_token", "timestamp", "superhero_id", "superhero_attack", "superhero_health", COUNT(*) AS distinct_count, MIN(CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)) AS landing
    FROM lib_server_lobby GROUP BY "etl_id", "msg_id", "game_token", "user_token", "timestamp", "superhero_id", "superhero_attack", "superhero_health"
  )
  SELECT "etl_id", "msg_id", "game_token", "user_token", "timestamp", "superhero_id", "superhero_attack", "superhero_health", distinct_count, CAST(year(landing) AS INTEGER) AS year,
         CAST(month(landing) AS INTEGER) AS month, CAST(day(landing) AS INTEGER) AS day
  FROM g
) GROUP BY year, month, day
UNION ALL
SELECT 'game_metrics' AS table_name, year, month, day, COUNT(*) AS rows FROM (
  WITH lobby AS (
    SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token,
           superhero_id, superhero_attack, superhero_health
    FROM lib_server_lobby
  ), turns AS (
    SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
           enemy_damage, enemy_health_prior, enemy_health_post
    FROM lib_server_game
  ), starts AS (
    SELECT game_token, MIN("timestamp") AS start_time FROM lobby GROUP BY game_token
  ), ends AS (
    SELECT game_token, MAX("timestamp") AS end_time FROM turns GROUP BY game_token
  ), dealt AS (
    SELECT game_token, user_token, COUNT(*) AS turns, SUM(enemy_damage) AS damage
    FROM turns GROUP BY game_token, user_token
  ), received AS (
    SELECT game_token, enemy_token AS user_token, SUM(enemy_damage) AS damage,
           MIN(enemy_health_post) AS low
    FROM turns GROUP BY game_token, enemy_token
  )
  SELECT CAST(year(s.start_time) AS INTEGER) AS year,
         CAST(month(s.start_time) AS INTEGER) AS month,
         CAST(day(s.start_time) AS INTEGER) AS day,
         l.user_token, l.superhero_id, l.game_token, s.start_time, e.end_time,
         CAST(date_diff('second', s.start_time, e.end_time) AS BIGINT) AS time_of_use_seconds,
         CAST(COALESCE(d.turns, 0) AS BIGINT) AS turns,
         CAST(COALESCE(d.damage, 0) AS BIGINT) AS damage_dealt,
         CAST(COALESCE(r.damage, 0) AS BIGINT) AS damage_received,
         CAST(CASE WHEN r.low > 0 THEN 1 ELSE 0 END AS INTEGER) AS win,
         CAST(CASE WHEN r.low = 0 THEN 1 ELSE 0 END AS INTEGER) AS loss
  FROM lobby l
  JOIN starts s ON s.game_token = l.game_token
  JOIN ends e ON e.game_token = l.game_token
  LEFT JOIN dealt d ON d.game_token = l.game_token AND d.user_token = l.user_token
  LEFT JOIN received r ON r.game_token = l.game_token AND r.user_token = l.user_token
  WHERE s.start_time IS NOT NULL
) GROUP BY year, month, day
UNION ALL
SELECT 'message_flow' AS table_name, year, month, day, COUNT(*) AS rows FROM (
  WITH log AS (
    SELECT DISTINCT etl_id, msg_id, level, "timestamp", name, log_message FROM log_meta
  ), buf AS (
    SELECT DISTINCT etl_id, msg_id, checksum, headers, "key", "offset", "partition",
           serialized_key_size, serialized_value_size, "timestamp", timestamp_type, topic, _is_protocol
    FROM buffer_meta
  ), runs AS (
    SELECT DISTINCT etl_id, service, mode, timestamp_start, timestamp_end FROM etl_meta
  )
  SELECT l.etl_id, l.msg_id, l."timestamp" AS log_timestamp, b."timestamp" AS buffer_timestamp,
         r.timestamp_start AS etl_timestamp_start, r.timestamp_end AS etl_timestamp_end,
         b.serialized_value_size AS buffer_content_size, r.service AS etl_service, r.mode AS etl_mode,
         CAST(year(l."timestamp") AS INTEGER) AS year,
         CAST(month(l."timestamp") AS INTEGER) AS month,
         CAST(day(l."timestamp") AS INTEGER) AS day
  FROM log l
  LEFT JOIN buf b ON b.msg_id = l.msg_id
  LEFT JOIN runs r ON r.etl_id = l.etl_id
) GROUP BY year, month, day
