-- Turns and damage between each pair of superheroes.
WITH lobby AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token,
         superhero_id, superhero_attack, superhero_health
  FROM lib_server_lobby
), turns AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token,
         enemy_damage, enemy_health_prior, enemy_health_post
  FROM lib_server_game
), ranked AS (
  SELECT game_token, user_token, superhero_id,
         ROW_NUMBER() OVER (PARTITION BY game_token, user_token
                            ORDER BY "timestamp" IS NULL, "timestamp", superhero_id) AS r
  FROM lobby WHERE superhero_id IS NOT NULL AND game_token IS NOT NULL AND user_token IS NOT NULL
), heroes AS (SELECT game_token, user_token, superhero_id AS hero FROM ranked WHERE r = 1)
SELECT a.hero AS attacker_hero, b.hero AS target_hero, COUNT(*) AS turns,
       CAST(COALESCE(SUM(t.enemy_damage), 0) AS BIGINT) AS damage,
       CAST(COALESCE(SUM(t.enemy_damage), 0) AS DOUBLE) / COUNT(*) AS avg_damage
FROM turns t
JOIN heroes a ON a.game_token = t.game_token AND a.user_token = t.user_token
JOIN heroes b ON b.game_token = t.game_token AND b.user_token = t.enemy_token
GROUP BY 1, 2
