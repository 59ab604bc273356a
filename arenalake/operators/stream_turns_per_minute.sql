-- Staged turns, damage and distinct games per minute of event time.
WITH turns AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
         enemy_damage, enemy_health_prior, enemy_health_post
  FROM lib_server_game
)
SELECT date_trunc('minute', "timestamp") AS minute, COUNT(*) AS turns,
       CAST(COALESCE(SUM(enemy_damage), 0) AS BIGINT) AS damage, COUNT(DISTINCT game_token) AS games
FROM turns WHERE "timestamp" IS NOT NULL GROUP BY 1
