-- Players who joined one game under two or more messages.
WITH lobby AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token,
         superhero_id, superhero_attack, superhero_health
  FROM lib_server_lobby
)
SELECT game_token, user_token, COUNT(DISTINCT msg_id) AS joins, MIN("timestamp") AS first_join, MAX("timestamp") AS last_join
FROM lobby WHERE game_token IS NOT NULL AND user_token IS NOT NULL
GROUP BY game_token, user_token HAVING COUNT(DISTINCT msg_id) >= 2
