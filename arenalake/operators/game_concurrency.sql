-- Games overlapping each hour and the most live at one instant within it (brute force over candidate instants).
WITH gs AS (
  WITH lobby AS (
    SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token,
           superhero_id, superhero_attack, superhero_health
    FROM lib_server_lobby
  ), turns AS (
    SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
           enemy_damage, enemy_health_prior, enemy_health_post
    FROM lib_server_game
  ), lob AS (
    SELECT game_token, COUNT(DISTINCT user_token) AS players, MIN("timestamp") AS start_time
    FROM lobby WHERE game_token IS NOT NULL GROUP BY game_token
  ), trn AS (
    SELECT game_token, COUNT(*) AS turns, MAX("timestamp") AS end_time, SUM(enemy_damage) AS dmg
    FROM turns WHERE game_token IS NOT NULL GROUP BY game_token
  ), recv AS (
    SELECT game_token, enemy_token AS user_token, MIN(enemy_health_post) AS low FROM turns GROUP BY 1, 2
  ), players AS (
    SELECT DISTINCT game_token, user_token FROM lobby WHERE game_token IS NOT NULL AND user_token IS NOT NULL
  ), outcome AS (
    SELECT p.game_token, COUNT(*) FILTER (WHERE r.low > 0) AS winners, COUNT(*) FILTER (WHERE r.low = 0) AS eliminated
    FROM players p JOIN recv r ON r.game_token = p.game_token AND r.user_token = p.user_token GROUP BY 1
  ), games AS (SELECT game_token FROM lob UNION SELECT game_token FROM trn)
  SELECT g.game_token, CAST(COALESCE(l.players, 0) AS BIGINT) AS players, CAST(COALESCE(t.turns, 0) AS BIGINT) AS turns,
         l.start_time, t.end_time, CAST(date_diff('second', l.start_time, t.end_time) AS BIGINT) AS duration_seconds,
         CAST(COALESCE(t.dmg, 0) AS BIGINT) AS total_damage, CAST(COALESCE(o.winners, 0) AS BIGINT) AS winners,
         CAST(COALESCE(o.eliminated, 0) AS BIGINT) AS eliminated
  FROM games g LEFT JOIN lob l ON l.game_token = g.game_token LEFT JOIN trn t ON t.game_token = g.game_token
  LEFT JOIN outcome o ON o.game_token = g.game_token
), g AS (
  SELECT start_time AS s, end_time AS e FROM gs
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', MIN(s)), date_trunc('hour', MAX(e)), INTERVAL 1 HOUR)) AS h FROM g
), cand AS (
  SELECT h, h AS t FROM hours UNION SELECT date_trunc('hour', s) AS h, s AS t FROM g
), conc AS (
  SELECT c.h, (SELECT COUNT(*) FROM g WHERE g.s <= c.t AND g.e >= c.t) AS n FROM cand c
), per AS (
  SELECT h, (SELECT COUNT(*) FROM g WHERE g.s < h + INTERVAL 1 HOUR AND g.e >= h) AS n FROM hours
)
SELECT per.h AS hour, per.n AS games, MAX(conc.n) AS peak
FROM per JOIN conc ON conc.h = per.h WHERE per.n > 0 GROUP BY per.h, per.n
