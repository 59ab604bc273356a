-- Per message: log, broker and load-end times and the delays between them.
WITH firsts AS (
  SELECT msg_id, min_by(struct_pack(t := "timestamp", e := etl_id),
                        struct_pack(a := "timestamp" IS NULL, b := "timestamp", c := etl_id)) AS s
  FROM log_meta WHERE msg_id IS NOT NULL GROUP BY msg_id
), queue AS (
  SELECT msg_id, MIN("timestamp") AS queue_time FROM buffer_meta WHERE msg_id IS NOT NULL GROUP BY msg_id
), ends AS (
  SELECT etl_id, MAX(timestamp_end) AS load_end FROM etl_meta GROUP BY etl_id
), dl AS (
  SELECT f.msg_id, f.s.t AS log_time, q.queue_time, e.load_end,
         CAST(floor(date_diff('microsecond', f.s.t, q.queue_time) / 1000) AS BIGINT) AS queue_delay_ms,
         CAST(floor(date_diff('microsecond', q.queue_time, e.load_end) / 1000) AS BIGINT) AS load_delay_ms
  FROM firsts f LEFT JOIN queue q ON q.msg_id = f.msg_id LEFT JOIN ends e ON e.etl_id = f.s.e
)
SELECT * FROM dl
