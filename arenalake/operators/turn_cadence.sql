-- Gaps between consecutive distinct turn times per game.
WITH turns AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
         enemy_damage, enemy_health_prior, enemy_health_post
  FROM lib_server_game
), ts AS (
  SELECT DISTINCT game_token, "timestamp" FROM turns WHERE "timestamp" IS NOT NULL AND game_token IS NOT NULL
), g AS (
  SELECT game_token, date_diff('microsecond', LAG("timestamp") OVER (PARTITION BY game_token ORDER BY "timestamp"), "timestamp") AS gap
  FROM ts
)
SELECT game_token, COUNT(gap) AS gaps, AVG(gap) / 1e6 AS mean_gap_seconds, MAX(gap) / 1e6 AS max_gap_seconds,
       COUNT(*) FILTER (WHERE gap > 30000000) AS long_gaps
FROM g GROUP BY game_token HAVING COUNT(gap) >= 1
