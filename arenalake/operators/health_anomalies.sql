-- Turns whose health figures do not add up, one row per problem.
WITH turns AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
         enemy_damage, enemy_health_prior, enemy_health_post
  FROM lib_server_game
)
SELECT game_token, msg_id, 'negative_health' AS problem, enemy_damage, enemy_health_prior, enemy_health_post
FROM turns WHERE enemy_health_post < 0
UNION ALL
SELECT game_token, msg_id, 'mismatch', enemy_damage, enemy_health_prior, enemy_health_post
FROM turns WHERE enemy_damage IS NOT NULL AND enemy_health_prior IS NOT NULL AND enemy_health_post IS NOT NULL
  AND enemy_health_post >= 0 AND greatest(enemy_health_prior - enemy_damage, 0) <> enemy_health_post
UNION ALL
SELECT game_token, msg_id, 'null_health', enemy_damage, enemy_health_prior, enemy_health_post
FROM turns WHERE enemy_health_post IS NULL
