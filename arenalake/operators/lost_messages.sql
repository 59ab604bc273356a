-- Per day and logger of each message's earliest log line: messages logged and never sent to the broker.
WITH firsts AS (
  SELECT msg_id,
         arg_min(struct_pack(ts := "timestamp", name := name),
                 struct_pack(a := "timestamp" IS NULL, b := "timestamp", c := name IS NULL, d := name)) AS s
  FROM log_meta WHERE msg_id IS NOT NULL GROUP BY msg_id
), sent AS (SELECT DISTINCT msg_id FROM buffer_meta WHERE msg_id IS NOT NULL)
SELECT CAST(f.s.ts AS DATE) AS date, f.s.name AS logger, COUNT(*) AS logged,
       COUNT(*) FILTER (WHERE sent.msg_id IS NULL) AS lost,
       CAST(COUNT(*) FILTER (WHERE sent.msg_id IS NULL) AS DOUBLE) / COUNT(*) AS lost_ratio
FROM firsts f LEFT JOIN sent ON sent.msg_id = f.msg_id
GROUP BY 1, 2
