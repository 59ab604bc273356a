-- Landing dates beyond a one-day look-back holding copies of turns staged for the first half of the landed range.
WITH dated AS (
  SELECT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token, enemy_damage,
         enemy_health_prior, enemy_health_post, CAST(strptime(regexp_extract(source_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS landing_date
  FROM lib_server_game
), bounds AS (
  SELECT MIN(landing_date) AS lo, MAX(landing_date) AS hi FROM dated
), win AS (
  SELECT lo AS s, CAST(lo + to_days(CAST(floor(date_diff('day', lo, hi) / 2) AS INTEGER)) AS DATE) AS e FROM bounds
), inside AS (
  SELECT DISTINCT etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token, enemy_damage,
         enemy_health_prior, enemy_health_post
  FROM dated, win WHERE landing_date BETWEEN s AND e
), outside AS (
  SELECT d.* FROM dated d, win
  WHERE d.landing_date IS NOT NULL AND NOT (d.landing_date BETWEEN s - INTERVAL 1 DAY AND e + INTERVAL 1 DAY)
), hits AS (
  SELECT o.* FROM outside o WHERE EXISTS (
    SELECT 1 FROM inside i WHERE i.etl_id IS NOT DISTINCT FROM o.etl_id AND i.msg_id IS NOT DISTINCT FROM o.msg_id
      AND i."timestamp" IS NOT DISTINCT FROM o."timestamp" AND i.game_token IS NOT DISTINCT FROM o.game_token
      AND i.user_token IS NOT DISTINCT FROM o.user_token AND i.action IS NOT DISTINCT FROM o.action
      AND i.enemy_token IS NOT DISTINCT FROM o.enemy_token AND i.enemy_damage IS NOT DISTINCT FROM o.enemy_damage
      AND i.enemy_health_prior IS NOT DISTINCT FROM o.enemy_health_prior
      AND i.enemy_health_post IS NOT DISTINCT FROM o.enemy_health_post)
)
SELECT landing_date,
       COUNT(DISTINCT (etl_id, msg_id, "timestamp", game_token, user_token, action, enemy_token, enemy_damage,
                       enemy_health_prior, enemy_health_post)) AS payloads,
       COUNT(*) AS rows
FROM hits GROUP BY landing_date
