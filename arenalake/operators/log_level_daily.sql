-- Log lines per day, logger and normalized level, with the error share.
WITH logs AS (
  SELECT DISTINCT etl_id, msg_id, level, "timestamp", name, log_message FROM log_meta
), per AS (
  SELECT CAST("timestamp" AS DATE) AS date, COALESCE(name, 'unknown') AS logger,
         CASE WHEN level IS NULL THEN 'UNKNOWN' WHEN upper(trim(level)) = 'WARN' THEN 'WARNING' ELSE upper(trim(level)) END AS level,
         COUNT(*) AS lines
  FROM logs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
)
SELECT date, logger, level, lines,
       CAST(SUM(CASE WHEN level IN ('ERROR', 'CRITICAL') THEN lines ELSE 0 END) OVER (PARTITION BY date, logger) AS DOUBLE)
         / SUM(lines) OVER (PARTITION BY date, logger) AS error_share
FROM per
