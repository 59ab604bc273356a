-- Game metrics per staged lobby row, over views lib_server_lobby and lib_server_game.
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
