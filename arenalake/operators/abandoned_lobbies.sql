-- Games joined in the lobby with no turn at all.
WITH lobby AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token,
         superhero_id, superhero_attack, superhero_health
  FROM lib_server_lobby
)
SELECT game_token, MIN("timestamp") AS start_time, COUNT(DISTINCT user_token) AS players, COUNT(*) AS joins
FROM lobby l
WHERE game_token IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lib_server_game t WHERE t.game_token = l.game_token)
GROUP BY game_token
