-- Distinct active and first-time players per day.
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
), days AS (
  SELECT DISTINCT user_token, CAST("timestamp" AS DATE) AS date FROM act
), firsts AS (SELECT user_token, MIN(date) AS date FROM days GROUP BY user_token),
newp AS (SELECT date, COUNT(*) AS n FROM firsts GROUP BY date)
SELECT d.date, COUNT(*) AS players, COALESCE(MAX(n.n), 0) AS new_players
FROM days d LEFT JOIN newp n ON n.date = d.date GROUP BY d.date
