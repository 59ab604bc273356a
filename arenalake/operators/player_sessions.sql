-- Player sessions split by more than 30 idle minutes.
WITH lobby AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token,
         superhero_id, superhero_attack, superhero_health
  FROM lib_server_lobby
), turns AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
         enemy_damage, enemy_health_prior, enemy_health_post
  FROM lib_server_game
), ev AS (
  SELECT user_token, "timestamp", game_token FROM lobby
  UNION ALL SELECT user_token, "timestamp", game_token FROM turns
), act AS (
  SELECT * FROM ev WHERE user_token IS NOT NULL AND "timestamp" IS NOT NULL
), o AS (
  SELECT *, LAG("timestamp") OVER (PARTITION BY user_token ORDER BY "timestamp") AS prev FROM act
), s AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, "timestamp") > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_token ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT user_token, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end, COUNT(*) AS events,
       COUNT(DISTINCT game_token) AS games
FROM s GROUP BY user_token, sid
