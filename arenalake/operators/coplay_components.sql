-- Players linked through shared games, transitively: smallest token of each component and its size.
WITH RECURSIVE edges AS (
  SELECT DISTINCT game_token, user_token FROM lib_server_lobby WHERE game_token IS NOT NULL AND user_token IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.user_token AS u, b.user_token AS v FROM edges a JOIN edges b ON a.game_token = b.game_token
), players AS (
  SELECT DISTINCT user_token FROM lib_server_lobby WHERE user_token IS NOT NULL
), reach(u, v) AS (
  SELECT user_token, user_token FROM players
  UNION
  SELECT r.u, p.v FROM reach r JOIN pairs p ON p.u = r.v
), comp AS (SELECT u AS user_token, MIN(v) AS component FROM reach GROUP BY u)
SELECT user_token, component, COUNT(*) OVER (PARTITION BY component) AS size FROM comp
