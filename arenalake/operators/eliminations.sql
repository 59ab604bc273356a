-- Turns that took a target from positive health to zero or below.
WITH turns AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
         enemy_damage, enemy_health_prior, enemy_health_post
  FROM lib_server_game
)
SELECT game_token, msg_id, "timestamp", user_token AS killer, enemy_token AS victim, -enemy_health_post AS overkill
FROM turns
WHERE enemy_health_prior IS NOT NULL AND enemy_health_post IS NOT NULL AND "timestamp" IS NOT NULL
  AND enemy_health_prior > 0 AND enemy_health_post <= 0
