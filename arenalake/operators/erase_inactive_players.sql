WITH seen AS (
  SELECT user_token AS token, timestamp FROM lib_server_lobby
  UNION ALL SELECT user_token, timestamp FROM lib_server_game
  UNION ALL SELECT enemy_token, timestamp FROM lib_server_game),
gone AS (
  SELECT translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
  FROM seen WHERE token IS NOT NULL GROUP BY 1 HAVING max(timestamp) < TIMESTAMP '2024-01-08'),
named AS (
  SELECT 'lib_server_lobby' AS table_name, source_file AS path, [user_token] AS words FROM lib_server_lobby
  UNION ALL SELECT 'lib_server_game', source_file, [user_token, enemy_token] FROM lib_server_game
  UNION ALL SELECT 'log_meta', source_file, regexp_extract_all(log_message, '[A-Za-z0-9_-]+') FROM log_meta
  UNION ALL SELECT 'raw_files', path, regexp_extract_all(body, '[A-Za-z0-9_-]+') FROM raw_files),
numbered AS (SELECT row_number() OVER () AS id, * FROM named),
hit AS (
  SELECT DISTINCT id FROM (SELECT id, unnest(words) AS word FROM numbered)
  JOIN gone ON translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = token)
SELECT table_name,
  try_cast(replace(regexp_extract(path, '(\d{4}/\d{1,2}/\d{1,2})/[^/]*$', 1), '/', '-') AS DATE) AS landing_date, count(*) AS rows
FROM numbered JOIN hit USING (id) GROUP BY ALL
