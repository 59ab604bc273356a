WITH members AS (
  SELECT DISTINCT game_token AS game, user_token AS player FROM lib_server_lobby
  WHERE game_token IS NOT NULL AND user_token IS NOT NULL),
sizes AS (SELECT game, count(*) AS players FROM members GROUP BY game),
hits AS (
  SELECT game_token AS game, user_token AS player, enemy_token AS enemy, count(*) AS n
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM lib_server_game) WHERE enemy_damage > 0 GROUP BY ALL),
dealt AS (SELECT game, player, sum(n) AS n FROM hits GROUP BY ALL),
pairs AS (
  SELECT x.player AS a, y.player AS b, game, players FROM members x JOIN members y USING (game) JOIN sizes USING (game)
  WHERE x.player < y.player),
often AS (SELECT a, b, count(*) AS games FROM pairs GROUP BY ALL HAVING count(*) >= 3),
sums AS (
  SELECT a, b, any_value(games) AS games, coalesce(sum(h.n), 0) + coalesce(sum(k.n), 0) AS hits,
    sum((coalesce(d.n, 0) + coalesce(e.n, 0)) / (players - 1)) AS expected
  FROM pairs JOIN often USING (a, b)
  LEFT JOIN dealt d ON d.game = pairs.game AND d.player = a LEFT JOIN dealt e ON e.game = pairs.game AND e.player = b
  LEFT JOIN hits h ON h.game = pairs.game AND h.player = a AND h.enemy = b
  LEFT JOIN hits k ON k.game = pairs.game AND k.player = b AND k.enemy = a
  GROUP BY a, b)
SELECT a, b, games, hits::BIGINT AS hits, expected::DOUBLE AS expected,
  CASE WHEN expected > 0 THEN hits / expected END::DOUBLE AS ratio
FROM sums
