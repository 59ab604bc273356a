-- Weekly retention of players by first-active week.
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
), weeks AS (
  SELECT DISTINCT user_token, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM act
), cohort AS (SELECT user_token, MIN(week) AS cohort FROM weeks GROUP BY user_token),
sizes AS (SELECT cohort, COUNT(*) AS size FROM cohort GROUP BY cohort),
active AS (
  SELECT c.cohort, CAST(date_diff('day', c.cohort, w.week) / 7 AS INTEGER) AS weeks_after, COUNT(*) AS active
  FROM weeks w JOIN cohort c ON c.user_token = w.user_token GROUP BY 1, 2
)
SELECT a.cohort, a.weeks_after, a.active, s.size, CAST(a.active AS DOUBLE) / s.size AS retention
FROM active a JOIN sizes s ON s.cohort = a.cohort
