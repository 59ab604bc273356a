-- Games with turns but no lobby row.
WITH turns AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
         enemy_damage, enemy_health_prior, enemy_health_post
  FROM lib_server_game
)
SELECT game_token, COUNT(*) AS turns, MIN("timestamp") AS first_turn, MAX("timestamp") AS last_turn,
       COUNT(DISTINCT user_token) AS attackers
FROM turns t
WHERE game_token IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lib_server_lobby l WHERE l.game_token = t.game_token)
GROUP BY game_token
