-- Daily mix of normalized turn actions with share and mean damage.
WITH turns AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
         enemy_damage, enemy_health_prior, enemy_health_post
  FROM lib_server_game
), per AS (
  SELECT CAST("timestamp" AS DATE) AS date, COALESCE(lower(trim(action)), 'unknown') AS action,
         COUNT(*) AS turns, CAST(AVG(enemy_damage) AS DOUBLE) AS mean_damage
  FROM turns WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT date, action, turns, CAST(turns AS DOUBLE) / SUM(turns) OVER (PARTITION BY date) AS share, mean_damage
FROM per
